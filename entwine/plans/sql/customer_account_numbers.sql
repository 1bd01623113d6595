-- 'AW' plus the customer id padded (or cut) to 8 characters; customers sharing a number.
WITH ids AS (SELECT DISTINCT customer_id FROM sales_customer),
n AS (SELECT customer_id, 'AW' || lpad(CAST(customer_id AS VARCHAR), 8, '0') AS account_number FROM ids)
SELECT customer_id, account_number, count(*) OVER (PARTITION BY account_number) AS keys_per_number FROM n
