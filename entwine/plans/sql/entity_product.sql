-- Versions of the product entity: one per key and change of tracked values.
WITH src AS (
  SELECT DISTINCT product_id AS k, modified_date AS ts,
         name AS product_name,
         CAST(make_flag AS VARCHAR) AS product_make_flag,
         CAST(finished_goods_flag AS VARCHAR) AS product_finished_goods_flag,
         color AS product_color,
         safety_stock_level AS product_safety_stock_level,
         reorder_point AS product_reorder_point,
         standard_cost AS product_standard_cost,
         list_price AS product_list_price,
         size AS product_size,
         weight AS product_weight,
         days_to_manufacture AS product_days_to_manufacture,
         rtrim(product_line) AS product_line,
         rtrim(class) AS product_class,
         rtrim(style) AS product_style,
         product_number AS product_number,
         sell_start_date AS product_sell_start_date,
         sell_end_date AS product_sell_end_date,
         discontinued_date AS product_discontinued_date
  FROM product),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, product_name, product_make_flag, product_finished_goods_flag, product_color, product_safety_stock_level, product_reorder_point, product_standard_cost, product_list_price, product_size, product_weight, product_days_to_manufacture, product_line, product_class, product_style,
         last_value(product_number) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS product_number,
         last_value(product_sell_start_date) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS product_sell_start_date,
         last_value(product_sell_end_date) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS product_sell_end_date,
         last_value(product_discontinued_date) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS product_discontinued_date,
         row_number() OVER w = 1 OR lag(product_name) OVER w IS DISTINCT FROM product_name OR lag(product_make_flag) OVER w IS DISTINCT FROM product_make_flag OR lag(product_finished_goods_flag) OVER w IS DISTINCT FROM product_finished_goods_flag OR lag(product_color) OVER w IS DISTINCT FROM product_color OR lag(product_safety_stock_level) OVER w IS DISTINCT FROM product_safety_stock_level OR lag(product_reorder_point) OVER w IS DISTINCT FROM product_reorder_point OR lag(product_standard_cost) OVER w IS DISTINCT FROM product_standard_cost OR lag(product_list_price) OVER w IS DISTINCT FROM product_list_price OR lag(product_size) OVER w IS DISTINCT FROM product_size OR lag(product_weight) OVER w IS DISTINCT FROM product_weight OR lag(product_days_to_manufacture) OVER w IS DISTINCT FROM product_days_to_manufacture OR lag(product_line) OVER w IS DISTINCT FROM product_line OR lag(product_class) OVER w IS DISTINCT FROM product_class OR lag(product_style) OVER w IS DISTINCT FROM product_style AS opens
  FROM obs
  WINDOW w AS (PARTITION BY k ORDER BY ts))
SELECT k AS product_key, ts AS valid_from,
       lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to, product_name, product_make_flag, product_finished_goods_flag, product_color, product_safety_stock_level, product_reorder_point, product_standard_cost, product_list_price, product_size, product_weight, product_days_to_manufacture, product_line, product_class, product_style, product_number, product_sell_start_date, product_sell_end_date, product_discontinued_date
FROM marked WHERE opens
