-- Versions of the address entity: one per key and change of tracked values.
WITH src AS (
  SELECT DISTINCT address_id AS k, modified_date AS ts,
         address_line_1 AS address_line_1,
         address_line_2 AS address_line_2,
         city AS address_city,
         postal_code AS address_postal_code
  FROM address),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, address_line_1, address_line_2, address_city, address_postal_code,
         
         row_number() OVER w = 1 OR lag(address_line_1) OVER w IS DISTINCT FROM address_line_1 OR lag(address_line_2) OVER w IS DISTINCT FROM address_line_2 OR lag(address_city) OVER w IS DISTINCT FROM address_city OR lag(address_postal_code) OVER w IS DISTINCT FROM address_postal_code AS opens
  FROM obs
  WINDOW w AS (PARTITION BY k ORDER BY ts))
SELECT k AS address_key, ts AS valid_from,
       lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to, address_line_1, address_line_2, address_city, address_postal_code
FROM marked WHERE opens
