-- Current order -> customer -> territory. With business dates (orders by order date,
-- customers by first order, territories by the epoch) every hop is valid on the
-- order date, so the as-of answer equals a plain lookup.
WITH obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sales_order_id, order_date
                                              ORDER BY revision_number DESC) AS rn
                 FROM sales_order_header) WHERE rn = 1),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sales_order_id ORDER BY order_date DESC) AS rn2
                 FROM obs) WHERE rn2 = 1),
cust AS (SELECT DISTINCT customer_id, territory_id FROM sales_customer)
SELECT o.sales_order_id, o.order_date, o.customer_id, c.territory_id,
       t.name AS territory_name, t."group" AS territory_group
FROM cur o
LEFT JOIN cust c ON c.customer_id = o.customer_id
LEFT JOIN sales_territory t ON t.territory_id = c.territory_id
