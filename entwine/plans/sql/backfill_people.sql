-- People dated by the earliest hire date of their employee rows, then by an earlier
-- customer date; NULL never replaces and is never replaced in the second pass.
WITH c AS (
  SELECT c.person_id,
         coalesce((SELECT min(h.order_date) FROM sales_order_header h
                   WHERE h.customer_id = c.customer_id), c.modified_date) AS d
  FROM sales_customer c),
p1 AS (
  SELECT p.business_entity_id,
         coalesce((SELECT min(CAST(e.hire_date AS TIMESTAMP)) FROM employee e
                   WHERE e.business_entity_id = p.business_entity_id), p.modified_date) AS d1
  FROM person p),
p2 AS (
  SELECT business_entity_id, d1,
         (SELECT min(c.d) FROM c WHERE c.person_id = p1.business_entity_id) AS cd
  FROM p1)
SELECT business_entity_id, CASE WHEN cd IS NOT NULL AND d1 IS NOT NULL AND cd < d1 THEN cd ELSE d1 END AS modified_date
FROM p2
