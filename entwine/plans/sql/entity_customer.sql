-- Versions of the customer entity: one per key and change of tracked values.
WITH src AS (
  SELECT DISTINCT customer_id AS k, modified_date AS ts,
         concat('AW', lpad(CAST(customer_id AS VARCHAR), 8, '0')) AS customer_account_number
  FROM sales_customer),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts,
         last_value(customer_account_number) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS customer_account_number,
         row_number() OVER w = 1 OR FALSE AS opens
  FROM obs
  WINDOW w AS (PARTITION BY k ORDER BY ts))
SELECT k AS customer_key, ts AS valid_from,
       lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to, customer_account_number
FROM marked WHERE opens
