-- Each store dated by its earliest customer, customers first dated by their first order.
WITH c AS (
  SELECT c.store_id,
         coalesce((SELECT min(h.order_date) FROM sales_order_header h
                   WHERE h.customer_id = c.customer_id), c.modified_date) AS d
  FROM sales_customer c)
SELECT s.business_entity_id,
       coalesce((SELECT min(c.d) FROM c WHERE c.store_id = s.business_entity_id), s.modified_date) AS modified_date
FROM store s
