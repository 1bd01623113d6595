-- Staged name and row count of every extract.
SELECT 'sales_territory' AS source_table, 'src__sales__sales_territory' AS staged_table, count(*) AS rows FROM sales_territory
UNION ALL SELECT 'special_offer', 'src__sales__special_offer', count(*) FROM special_offer
UNION ALL SELECT 'product', 'src__production__product', count(*) FROM product
UNION ALL SELECT 'product_list_price_history', 'src__production__product_list_price_history', count(*) FROM product_list_price_history
UNION ALL SELECT 'person', 'src__person__person', count(*) FROM person
UNION ALL SELECT 'address', 'src__person__address', count(*) FROM address
UNION ALL SELECT 'employee', 'src__human_resources__employee', count(*) FROM employee
UNION ALL SELECT 'sales_person', 'src__sales__sales_person', count(*) FROM sales_person
UNION ALL SELECT 'store', 'src__sales__store', count(*) FROM store
UNION ALL SELECT 'sales_customer', 'src__sales__customer', count(*) FROM sales_customer
UNION ALL SELECT 'sales_order_header', 'src__sales__sales_order_header', count(*) FROM sales_order_header
UNION ALL SELECT 'sales_order_detail', 'src__sales__sales_order_detail', count(*) FROM sales_order_detail
