-- Each customer dated by its first order, else its own date.
SELECT c.customer_id,
       coalesce((SELECT min(h.order_date) FROM sales_order_header h
                 WHERE h.customer_id = c.customer_id), c.modified_date) AS modified_date
FROM sales_customer c
