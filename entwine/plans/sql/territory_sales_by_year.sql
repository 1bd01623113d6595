-- Orders and sales per territory group and order year: each order once, from its
-- latest observation; the customer's territory by plain lookup.
WITH latest AS (
  SELECT * FROM (
    SELECT h.*, row_number() OVER (PARTITION BY sales_order_id
                                   ORDER BY modified_date DESC, revision_number DESC) AS rn
    FROM sales_order_header h) WHERE rn = 1),
cust AS (SELECT DISTINCT customer_id, territory_id FROM sales_customer)
SELECT t."group" AS territory_group,
       CAST(year(o.order_date) AS INTEGER) AS order_year,
       count(*) AS orders,
       CAST(sum(o.sub_total) AS DECIMAL(29,4)) AS sub_total
FROM latest o
LEFT JOIN cust c ON c.customer_id = o.customer_id
LEFT JOIN sales_territory t ON t.territory_id = c.territory_id
GROUP BY 1, 2
