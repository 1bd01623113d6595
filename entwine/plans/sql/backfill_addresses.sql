WITH customer AS (
  SELECT c.person_id, coalesce(o.first, c.modified_date) AS dated
  FROM sales_customer c LEFT JOIN (SELECT customer_id, min(order_date) AS first FROM sales_order_header GROUP BY 1) o
    USING (customer_id)
), hired AS (
  SELECT p.business_entity_id AS id, coalesce(e.first, p.modified_date) AS dated
  FROM person p LEFT JOIN (SELECT business_entity_id, CAST(min(hire_date) AS TIMESTAMP) AS first FROM employee GROUP BY 1) e
    USING (business_entity_id)
), people AS (
  SELECT h.id, min(CASE WHEN c.first < h.dated THEN c.first ELSE h.dated END) AS dated
  FROM hired h LEFT JOIN (SELECT person_id AS id, min(dated) AS first FROM customer GROUP BY 1) c USING (id)
  GROUP BY h.id
), bridge AS (
  SELECT b.business_entity_id, b.address_id, coalesce(p.dated, b.modified_date) AS dated
  FROM business_entity_address b LEFT JOIN people p ON p.id = b.business_entity_id
)
SELECT 'business_entity_address' AS table_name, business_entity_id AS row_key, dated AS modified_date FROM bridge
UNION ALL
SELECT 'address', a.address_id, coalesce(b.first, a.modified_date)
FROM address a LEFT JOIN (SELECT address_id, min(dated) AS first FROM bridge GROUP BY 1) b USING (address_id)
