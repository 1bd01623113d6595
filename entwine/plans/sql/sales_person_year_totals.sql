-- Orders and sales per sales person and year, with the sales person's territory.
WITH latest AS (
  SELECT * FROM (
    SELECT h.*, row_number() OVER (PARTITION BY sales_order_id
                                   ORDER BY modified_date DESC, revision_number DESC) AS rn
    FROM sales_order_header h) WHERE rn = 1)
SELECT o.sales_person_id,
       CAST(year(o.order_date) AS INTEGER) AS order_year,
       count(*) AS orders,
       CAST(sum(o.sub_total) AS DECIMAL(29,4)) AS sub_total,
       max(sp.territory_id) AS territory_id
FROM latest o
LEFT JOIN sales_person sp ON sp.business_entity_id = o.sales_person_id
WHERE o.sales_person_id IS NOT NULL
GROUP BY 1, 2
