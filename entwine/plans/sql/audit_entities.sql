-- Key and fill-count metrics of the order header table.
SELECT 'rows' AS metric, count(*) AS value FROM sales_order_header
UNION ALL
SELECT 'null_keys', count(*) FILTER (WHERE sales_order_id IS NULL) FROM sales_order_header
UNION ALL
SELECT 'keys', count(DISTINCT sales_order_id) FROM sales_order_header
UNION ALL
SELECT 'conflicting_key_times', count(*) FROM (SELECT sales_order_id, modified_date FROM (SELECT DISTINCT * FROM sales_order_header) GROUP BY 1, 2 HAVING count(*) > 1)
UNION ALL
SELECT 'filled:revision_number', count("revision_number") FROM sales_order_header
UNION ALL
SELECT 'filled:order_date', count("order_date") FROM sales_order_header
UNION ALL
SELECT 'filled:due_date', count("due_date") FROM sales_order_header
UNION ALL
SELECT 'filled:ship_date', count("ship_date") FROM sales_order_header
UNION ALL
SELECT 'filled:status', count("status") FROM sales_order_header
UNION ALL
SELECT 'filled:online_order_flag', count("online_order_flag") FROM sales_order_header
UNION ALL
SELECT 'filled:sales_order_number', count("sales_order_number") FROM sales_order_header
UNION ALL
SELECT 'filled:purchase_order_number', count("purchase_order_number") FROM sales_order_header
UNION ALL
SELECT 'filled:account_number', count("account_number") FROM sales_order_header
UNION ALL
SELECT 'filled:customer_id', count("customer_id") FROM sales_order_header
UNION ALL
SELECT 'filled:sales_person_id', count("sales_person_id") FROM sales_order_header
UNION ALL
SELECT 'filled:territory_id', count("territory_id") FROM sales_order_header
UNION ALL
SELECT 'filled:bill_to_address_id', count("bill_to_address_id") FROM sales_order_header
UNION ALL
SELECT 'filled:ship_to_address_id', count("ship_to_address_id") FROM sales_order_header
UNION ALL
SELECT 'filled:ship_method_id', count("ship_method_id") FROM sales_order_header
UNION ALL
SELECT 'filled:credit_card_id', count("credit_card_id") FROM sales_order_header
UNION ALL
SELECT 'filled:credit_card_approval_code', count("credit_card_approval_code") FROM sales_order_header
UNION ALL
SELECT 'filled:currency_rate_id', count("currency_rate_id") FROM sales_order_header
UNION ALL
SELECT 'filled:sub_total', count("sub_total") FROM sales_order_header
UNION ALL
SELECT 'filled:tax_amt', count("tax_amt") FROM sales_order_header
UNION ALL
SELECT 'filled:freight', count("freight") FROM sales_order_header
UNION ALL
SELECT 'filled:total_due', count("total_due") FROM sales_order_header
UNION ALL
SELECT 'filled:comment', count("comment") FROM sales_order_header
UNION ALL
SELECT 'filled:rowguid', count("rowguid") FROM sales_order_header
UNION ALL
SELECT 'filled:modified_date', count("modified_date") FROM sales_order_header
