-- First and last order date and order count per customer found on orders.
WITH latest AS (
  SELECT * FROM (
    SELECT h.*, row_number() OVER (PARTITION BY sales_order_id
                                   ORDER BY modified_date DESC, revision_number DESC) AS rn
    FROM sales_order_header h) WHERE rn = 1)
SELECT o.customer_id,
       min(o.order_date) AS first_order_date,
       max(o.order_date) AS last_order_date,
       count(DISTINCT o.sales_order_id) AS orders,
       o.customer_id IN (SELECT customer_id FROM sales_customer WHERE customer_id IS NOT NULL) AS known
FROM latest o
GROUP BY o.customer_id
