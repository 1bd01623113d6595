-- Versions of the sales_territory entity: one per key and change of tracked values.
WITH src AS (
  SELECT DISTINCT territory_id AS k, modified_date AS ts,
         name AS sales_territory_name,
         country_region_code AS sales_territory_country_region_code,
         "group" AS sales_territory_group
  FROM sales_territory),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, sales_territory_name, sales_territory_country_region_code, sales_territory_group,
         
         row_number() OVER w = 1 OR lag(sales_territory_name) OVER w IS DISTINCT FROM sales_territory_name OR lag(sales_territory_country_region_code) OVER w IS DISTINCT FROM sales_territory_country_region_code OR lag(sales_territory_group) OVER w IS DISTINCT FROM sales_territory_group AS opens
  FROM obs
  WINDOW w AS (PARTITION BY k ORDER BY ts))
SELECT k AS sales_territory_key, ts AS valid_from,
       lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to, sales_territory_name, sales_territory_country_region_code, sales_territory_group
FROM marked WHERE opens
