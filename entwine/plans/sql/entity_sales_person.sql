-- Versions of the sales_person entity: one per key and change of tracked values.
WITH src AS (
  SELECT DISTINCT business_entity_id AS k, modified_date AS ts,
         sales_quota AS sales_person_sales_quota,
         bonus AS sales_person_bonus,
         commission_pct AS sales_person_commission_pct,
         sales_ytd AS sales_person_sales_ytd,
         sales_last_year AS sales_person_sales_last_year
  FROM sales_person),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, sales_person_sales_quota, sales_person_bonus, sales_person_commission_pct, sales_person_sales_ytd, sales_person_sales_last_year,
         
         row_number() OVER w = 1 OR lag(sales_person_sales_quota) OVER w IS DISTINCT FROM sales_person_sales_quota OR lag(sales_person_bonus) OVER w IS DISTINCT FROM sales_person_bonus OR lag(sales_person_commission_pct) OVER w IS DISTINCT FROM sales_person_commission_pct OR lag(sales_person_sales_ytd) OVER w IS DISTINCT FROM sales_person_sales_ytd OR lag(sales_person_sales_last_year) OVER w IS DISTINCT FROM sales_person_sales_last_year AS opens
  FROM obs
  WINDOW w AS (PARTITION BY k ORDER BY ts))
SELECT k AS sales_person_key, ts AS valid_from,
       lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to, sales_person_sales_quota, sales_person_bonus, sales_person_commission_pct, sales_person_sales_ytd, sales_person_sales_last_year
FROM marked WHERE opens
