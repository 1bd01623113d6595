-- Every extract re-dated by the cascade, as (table_name, row_key, modified_date); addresses keep
-- their loaded dates.
WITH cust AS (
  SELECT c.*, coalesce((SELECT min(h.order_date) FROM sales_order_header h
                        WHERE h.customer_id = c.customer_id), c.modified_date) AS d
  FROM sales_customer c),
p1 AS (
  SELECT p.business_entity_id,
         coalesce((SELECT min(CAST(e.hire_date AS TIMESTAMP)) FROM employee e
                   WHERE e.business_entity_id = p.business_entity_id), p.modified_date) AS d1
  FROM person p),
p2 AS (SELECT business_entity_id, d1,
              (SELECT min(c.d) FROM cust c WHERE c.person_id = p1.business_entity_id) AS cd FROM p1)
SELECT 'sales_territory' AS table_name, territory_id AS row_key,
       (SELECT min(order_date) FROM sales_order_header) AS modified_date FROM sales_territory
UNION ALL SELECT 'special_offer', special_offer_id, start_date FROM special_offer
UNION ALL SELECT 'product', product_id, sell_start_date - INTERVAL 30 DAY FROM product
UNION ALL SELECT 'product_list_price_history', product_id, start_date FROM product_list_price_history
UNION ALL SELECT 'person', business_entity_id,
                 CASE WHEN cd IS NOT NULL AND d1 IS NOT NULL AND cd < d1 THEN cd ELSE d1 END FROM p2
UNION ALL SELECT 'address', address_id, modified_date FROM address
UNION ALL SELECT 'employee', business_entity_id, CAST(hire_date AS TIMESTAMP) FROM employee
UNION ALL SELECT 'sales_person', s.business_entity_id,
                 coalesce((SELECT min(CAST(e.hire_date AS TIMESTAMP)) FROM employee e
                           WHERE e.business_entity_id = s.business_entity_id), s.modified_date)
          FROM sales_person s
UNION ALL SELECT 'store', s.business_entity_id,
                 coalesce((SELECT min(c.d) FROM cust c WHERE c.store_id = s.business_entity_id), s.modified_date)
          FROM store s
UNION ALL SELECT 'sales_customer', customer_id, d FROM cust
UNION ALL SELECT 'sales_order_header', sales_order_id, order_date FROM sales_order_header
UNION ALL SELECT 'sales_order_detail', d.sales_order_id,
                 coalesce((SELECT min(h.order_date) FROM sales_order_header h
                           WHERE h.sales_order_id = d.sales_order_id), d.modified_date)
          FROM sales_order_detail d
