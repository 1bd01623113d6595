-- Violations per rule of a stage product run, zero counts included.
SELECT 'product' AS table_name, 'check:safety_stock_level' AS rule, count(*) FILTER (WHERE NOT coalesce(safety_stock_level > 0, TRUE)) AS violations FROM product
UNION ALL
SELECT 'product' AS table_name, 'check:reorder_point' AS rule, count(*) FILTER (WHERE NOT coalesce(reorder_point > 0, TRUE)) AS violations FROM product
UNION ALL
SELECT 'product' AS table_name, 'check:standard_cost' AS rule, count(*) FILTER (WHERE NOT coalesce(standard_cost >= 0, TRUE)) AS violations FROM product
UNION ALL
SELECT 'product' AS table_name, 'check:list_price' AS rule, count(*) FILTER (WHERE NOT coalesce(list_price >= 0, TRUE)) AS violations FROM product
UNION ALL
SELECT 'product' AS table_name, 'check:weight' AS rule, count(*) FILTER (WHERE NOT coalesce(weight > 0, TRUE)) AS violations FROM product
UNION ALL
SELECT 'product' AS table_name, 'check:days_to_manufacture' AS rule, count(*) FILTER (WHERE NOT coalesce(days_to_manufacture >= 0, TRUE)) AS violations FROM product
UNION ALL
SELECT 'product' AS table_name, 'check:product_line' AS rule, count(*) FILTER (WHERE NOT coalesce(upper(rtrim(product_line)) IN ('S','T','M','R'), TRUE)) AS violations FROM product
UNION ALL
SELECT 'product' AS table_name, 'check:class' AS rule, count(*) FILTER (WHERE NOT coalesce(upper(rtrim(class)) IN ('L','M','H'), TRUE)) AS violations FROM product
UNION ALL
SELECT 'product' AS table_name, 'check:style' AS rule, count(*) FILTER (WHERE NOT coalesce(upper(rtrim(style)) IN ('W','M','U'), TRUE)) AS violations FROM product
UNION ALL
SELECT 'product' AS table_name, 'check:sell_end_date' AS rule, count(*) FILTER (WHERE NOT coalesce(sell_end_date >= sell_start_date, TRUE)) AS violations FROM product
