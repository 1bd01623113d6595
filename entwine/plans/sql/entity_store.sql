-- Versions of the store entity: one per key and change of tracked values.
WITH src AS (
  SELECT DISTINCT business_entity_id AS k, modified_date AS ts,
         name AS store_name
  FROM store),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, store_name,
         
         row_number() OVER w = 1 OR lag(store_name) OVER w IS DISTINCT FROM store_name AS opens
  FROM obs
  WINDOW w AS (PARTITION BY k ORDER BY ts))
SELECT k AS store_key, ts AS valid_from,
       lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to, store_name
FROM marked WHERE opens
