-- NULLs in declared-required columns, one row per row and column.
SELECT table_name, row_key, column_name FROM (
  SELECT 'sales_order_header' AS table_name, sales_order_id AS row_key,
         unnest([CASE WHEN sales_order_id IS NULL THEN 'sales_order_id' END,
                 CASE WHEN revision_number IS NULL THEN 'revision_number' END,
                 CASE WHEN order_date IS NULL THEN 'order_date' END,
                 CASE WHEN due_date IS NULL THEN 'due_date' END,
                 CASE WHEN status IS NULL THEN 'status' END,
                 CASE WHEN online_order_flag IS NULL THEN 'online_order_flag' END,
                 CASE WHEN customer_id IS NULL THEN 'customer_id' END,
                 CASE WHEN bill_to_address_id IS NULL THEN 'bill_to_address_id' END,
                 CASE WHEN ship_to_address_id IS NULL THEN 'ship_to_address_id' END,
                 CASE WHEN ship_method_id IS NULL THEN 'ship_method_id' END,
                 CASE WHEN sub_total IS NULL THEN 'sub_total' END,
                 CASE WHEN tax_amt IS NULL THEN 'tax_amt' END,
                 CASE WHEN freight IS NULL THEN 'freight' END,
                 CASE WHEN rowguid IS NULL THEN 'rowguid' END,
                 CASE WHEN modified_date IS NULL THEN 'modified_date' END]) AS column_name
  FROM sales_order_header
  UNION ALL
  SELECT 'sales_order_detail', sales_order_id,
         unnest([CASE WHEN sales_order_id IS NULL THEN 'sales_order_id' END,
                 CASE WHEN sales_order_detail_id IS NULL THEN 'sales_order_detail_id' END,
                 CASE WHEN order_qty IS NULL THEN 'order_qty' END,
                 CASE WHEN product_id IS NULL THEN 'product_id' END,
                 CASE WHEN special_offer_id IS NULL THEN 'special_offer_id' END,
                 CASE WHEN unit_price IS NULL THEN 'unit_price' END,
                 CASE WHEN unit_price_discount IS NULL THEN 'unit_price_discount' END,
                 CASE WHEN rowguid IS NULL THEN 'rowguid' END,
                 CASE WHEN modified_date IS NULL THEN 'modified_date' END])
  FROM sales_order_detail
  UNION ALL
  SELECT 'address', address_id,
         unnest([CASE WHEN address_id IS NULL THEN 'address_id' END,
                 CASE WHEN address_line_1 IS NULL THEN 'address_line_1' END,
                 CASE WHEN city IS NULL THEN 'city' END,
                 CASE WHEN state_province_id IS NULL THEN 'state_province_id' END,
                 CASE WHEN postal_code IS NULL THEN 'postal_code' END,
                 CASE WHEN rowguid IS NULL THEN 'rowguid' END,
                 CASE WHEN modified_date IS NULL THEN 'modified_date' END])
  FROM address)
WHERE column_name IS NOT NULL
