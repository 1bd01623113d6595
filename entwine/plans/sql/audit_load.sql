-- Row count and modified_date range per extract.
SELECT 'address' AS table_name, count(*) AS rows, min(modified_date) AS min_modified_date, max(modified_date) AS max_modified_date FROM address
UNION ALL
SELECT 'employee' AS table_name, count(*) AS rows, min(modified_date) AS min_modified_date, max(modified_date) AS max_modified_date FROM employee
UNION ALL
SELECT 'person' AS table_name, count(*) AS rows, min(modified_date) AS min_modified_date, max(modified_date) AS max_modified_date FROM person
UNION ALL
SELECT 'product' AS table_name, count(*) AS rows, min(modified_date) AS min_modified_date, max(modified_date) AS max_modified_date FROM product
UNION ALL
SELECT 'product_list_price_history' AS table_name, count(*) AS rows, min(modified_date) AS min_modified_date, max(modified_date) AS max_modified_date FROM product_list_price_history
UNION ALL
SELECT 'sales_customer' AS table_name, count(*) AS rows, min(modified_date) AS min_modified_date, max(modified_date) AS max_modified_date FROM sales_customer
UNION ALL
SELECT 'sales_order_detail' AS table_name, count(*) AS rows, min(modified_date) AS min_modified_date, max(modified_date) AS max_modified_date FROM sales_order_detail
UNION ALL
SELECT 'sales_order_header' AS table_name, count(*) AS rows, min(modified_date) AS min_modified_date, max(modified_date) AS max_modified_date FROM sales_order_header
UNION ALL
SELECT 'sales_person' AS table_name, count(*) AS rows, min(modified_date) AS min_modified_date, max(modified_date) AS max_modified_date FROM sales_person
UNION ALL
SELECT 'sales_territory' AS table_name, count(*) AS rows, min(modified_date) AS min_modified_date, max(modified_date) AS max_modified_date FROM sales_territory
UNION ALL
SELECT 'special_offer' AS table_name, count(*) AS rows, min(modified_date) AS min_modified_date, max(modified_date) AS max_modified_date FROM special_offer
UNION ALL
SELECT 'store' AS table_name, count(*) AS rows, min(modified_date) AS min_modified_date, max(modified_date) AS max_modified_date FROM store
