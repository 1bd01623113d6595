-- Violations per rule of a stage sales order detail run, zero counts included.
SELECT 'sales_order_detail' AS table_name, 'check:order_qty' AS rule, count(*) FILTER (WHERE NOT coalesce(order_qty > 0, TRUE)) AS violations FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'check:unit_price' AS rule, count(*) FILTER (WHERE NOT coalesce(unit_price >= 0, TRUE)) AS violations FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'check:unit_price_discount' AS rule, count(*) FILTER (WHERE NOT coalesce(unit_price_discount >= 0, TRUE)) AS violations FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'not_null:sales_order_id' AS rule, count(*) FILTER (WHERE sales_order_id IS NULL) AS violations FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'not_null:sales_order_detail_id' AS rule, count(*) FILTER (WHERE sales_order_detail_id IS NULL) AS violations FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'not_null:order_qty' AS rule, count(*) FILTER (WHERE order_qty IS NULL) AS violations FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'not_null:product_id' AS rule, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'not_null:special_offer_id' AS rule, count(*) FILTER (WHERE special_offer_id IS NULL) AS violations FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'not_null:unit_price' AS rule, count(*) FILTER (WHERE unit_price IS NULL) AS violations FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'not_null:unit_price_discount' AS rule, count(*) FILTER (WHERE unit_price_discount IS NULL) AS violations FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'not_null:rowguid' AS rule, count(*) FILTER (WHERE rowguid IS NULL) AS violations FROM sales_order_detail
UNION ALL
SELECT 'sales_order_detail' AS table_name, 'not_null:modified_date' AS rule, count(*) FILTER (WHERE modified_date IS NULL) AS violations FROM sales_order_detail
