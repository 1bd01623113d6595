-- Order lines breaking a value rule.
SELECT sales_order_detail_id, rule FROM (
  SELECT sales_order_detail_id, unnest([
    CASE WHEN NOT coalesce(order_qty > 0, TRUE) THEN 'order_qty' END,
    CASE WHEN NOT coalesce(unit_price >= 0, TRUE) THEN 'unit_price' END,
    CASE WHEN NOT coalesce(unit_price_discount >= 0, TRUE) THEN 'unit_price_discount' END]) AS rule
  FROM sales_order_detail)
WHERE rule IS NOT NULL
