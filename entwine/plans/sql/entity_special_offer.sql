-- Versions of the special_offer entity: one per key and change of tracked values.
WITH src AS (
  SELECT DISTINCT special_offer_id AS k, modified_date AS ts,
         description AS special_offer_description,
         discount_pct AS special_offer_discount_pct,
         type AS special_offer_type,
         category AS special_offer_category,
         min_qty AS special_offer_min_qty,
         max_qty AS special_offer_max_qty,
         start_date AS special_offer_start_date,
         end_date AS special_offer_end_date
  FROM special_offer),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, special_offer_description, special_offer_discount_pct, special_offer_type, special_offer_category, special_offer_min_qty, special_offer_max_qty,
         last_value(special_offer_start_date) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS special_offer_start_date,
         last_value(special_offer_end_date) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS special_offer_end_date,
         row_number() OVER w = 1 OR lag(special_offer_description) OVER w IS DISTINCT FROM special_offer_description OR lag(special_offer_discount_pct) OVER w IS DISTINCT FROM special_offer_discount_pct OR lag(special_offer_type) OVER w IS DISTINCT FROM special_offer_type OR lag(special_offer_category) OVER w IS DISTINCT FROM special_offer_category OR lag(special_offer_min_qty) OVER w IS DISTINCT FROM special_offer_min_qty OR lag(special_offer_max_qty) OVER w IS DISTINCT FROM special_offer_max_qty AS opens
  FROM obs
  WINDOW w AS (PARTITION BY k ORDER BY ts))
SELECT k AS special_offer_key, ts AS valid_from,
       lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to, special_offer_description, special_offer_discount_pct, special_offer_type, special_offer_category, special_offer_min_qty, special_offer_max_qty, special_offer_start_date, special_offer_end_date
FROM marked WHERE opens
