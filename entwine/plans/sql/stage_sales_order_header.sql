-- Violations per rule of a stage sales order header run, zero counts included.
SELECT 'sales_order_header' AS table_name, 'check:status' AS rule, count(*) FILTER (WHERE NOT coalesce(status BETWEEN 0 AND 8, TRUE)) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'check:due_date' AS rule, count(*) FILTER (WHERE NOT coalesce(due_date >= order_date, TRUE)) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'check:ship_date' AS rule, count(*) FILTER (WHERE NOT coalesce(ship_date >= order_date, TRUE)) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'check:sub_total' AS rule, count(*) FILTER (WHERE NOT coalesce(sub_total >= 0, TRUE)) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'check:tax_amt' AS rule, count(*) FILTER (WHERE NOT coalesce(tax_amt >= 0, TRUE)) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'check:freight' AS rule, count(*) FILTER (WHERE NOT coalesce(freight >= 0, TRUE)) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'not_null:sales_order_id' AS rule, count(*) FILTER (WHERE sales_order_id IS NULL) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'not_null:revision_number' AS rule, count(*) FILTER (WHERE revision_number IS NULL) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'not_null:order_date' AS rule, count(*) FILTER (WHERE order_date IS NULL) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'not_null:due_date' AS rule, count(*) FILTER (WHERE due_date IS NULL) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'not_null:status' AS rule, count(*) FILTER (WHERE status IS NULL) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'not_null:online_order_flag' AS rule, count(*) FILTER (WHERE online_order_flag IS NULL) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'not_null:customer_id' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'not_null:bill_to_address_id' AS rule, count(*) FILTER (WHERE bill_to_address_id IS NULL) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'not_null:ship_to_address_id' AS rule, count(*) FILTER (WHERE ship_to_address_id IS NULL) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'not_null:ship_method_id' AS rule, count(*) FILTER (WHERE ship_method_id IS NULL) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'not_null:sub_total' AS rule, count(*) FILTER (WHERE sub_total IS NULL) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'not_null:tax_amt' AS rule, count(*) FILTER (WHERE tax_amt IS NULL) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'not_null:freight' AS rule, count(*) FILTER (WHERE freight IS NULL) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'not_null:rowguid' AS rule, count(*) FILTER (WHERE rowguid IS NULL) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'not_null:modified_date' AS rule, count(*) FILTER (WHERE modified_date IS NULL) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'text_fit:purchase_order_number' AS rule, count(*) FILTER (WHERE length(purchase_order_number) > 25) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'text_fit:account_number' AS rule, count(*) FILTER (WHERE length(account_number) > 15) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'text_fit:credit_card_approval_code' AS rule, count(*) FILTER (WHERE length(credit_card_approval_code) > 15) AS violations FROM sales_order_header
UNION ALL
SELECT 'sales_order_header' AS table_name, 'text_fit:comment' AS rule, count(*) FILTER (WHERE length(comment) > 128) AS violations FROM sales_order_header
