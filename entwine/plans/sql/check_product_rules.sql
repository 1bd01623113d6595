-- Products breaking a value rule; NULL operands pass, codes ignore case and trailing blanks.
SELECT product_id, rule FROM (
  SELECT product_id, unnest([
    CASE WHEN NOT coalesce(safety_stock_level > 0, TRUE) THEN 'safety_stock_level' END,
    CASE WHEN NOT coalesce(reorder_point > 0, TRUE) THEN 'reorder_point' END,
    CASE WHEN NOT coalesce(standard_cost >= 0, TRUE) THEN 'standard_cost' END,
    CASE WHEN NOT coalesce(list_price >= 0, TRUE) THEN 'list_price' END,
    CASE WHEN NOT coalesce(weight > 0, TRUE) THEN 'weight' END,
    CASE WHEN NOT coalesce(days_to_manufacture >= 0, TRUE) THEN 'days_to_manufacture' END,
    CASE WHEN NOT coalesce(upper(rtrim(product_line)) IN ('S', 'T', 'M', 'R'), TRUE) THEN 'product_line' END,
    CASE WHEN NOT coalesce(upper(rtrim(class)) IN ('L', 'M', 'H'), TRUE) THEN 'class' END,
    CASE WHEN NOT coalesce(upper(rtrim(style)) IN ('W', 'M', 'U'), TRUE) THEN 'style' END,
    CASE WHEN NOT coalesce(sell_end_date >= sell_start_date, TRUE) THEN 'sell_end_date' END]) AS rule
  FROM product)
WHERE rule IS NOT NULL
