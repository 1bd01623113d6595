-- Header rows whose modified_date is not the order date (NULL-safe), with the five
-- smallest distinct order ids among them.
SELECT count(*) AS rows,
       count(*) FILTER (WHERE modified_date IS DISTINCT FROM order_date) AS mismatches,
       (SELECT coalesce(list(sales_order_id ORDER BY sales_order_id), [])
        FROM (SELECT DISTINCT sales_order_id FROM sales_order_header
              WHERE modified_date IS DISTINCT FROM order_date AND sales_order_id IS NOT NULL
              ORDER BY sales_order_id LIMIT 5)) AS first_ids
FROM sales_order_header
