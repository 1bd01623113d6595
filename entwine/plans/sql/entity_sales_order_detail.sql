-- Versions of the sales_order_detail entity: one per key and change of tracked values.
WITH src AS (
  SELECT DISTINCT sales_order_detail_id AS k, modified_date AS ts,
         order_qty AS sales_order_detail_order_qty,
         unit_price AS sales_order_detail_unit_price,
         unit_price_discount AS sales_order_detail_unit_price_discount,
         carrier_tracking_number AS sales_order_detail_carrier_tracking_number
  FROM sales_order_detail),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, sales_order_detail_order_qty, sales_order_detail_unit_price, sales_order_detail_unit_price_discount,
         last_value(sales_order_detail_carrier_tracking_number) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS sales_order_detail_carrier_tracking_number,
         row_number() OVER w = 1 OR lag(sales_order_detail_order_qty) OVER w IS DISTINCT FROM sales_order_detail_order_qty OR lag(sales_order_detail_unit_price) OVER w IS DISTINCT FROM sales_order_detail_unit_price OR lag(sales_order_detail_unit_price_discount) OVER w IS DISTINCT FROM sales_order_detail_unit_price_discount AS opens
  FROM obs
  WINDOW w AS (PARTITION BY k ORDER BY ts))
SELECT k AS sales_order_detail_key, ts AS valid_from,
       lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to, sales_order_detail_order_qty, sales_order_detail_unit_price, sales_order_detail_unit_price_discount, sales_order_detail_carrier_tracking_number
FROM marked WHERE opens
