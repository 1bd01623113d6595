SELECT DISTINCT d.batch_id, d.sales_order_id, d.revision_number, d.modified_date,
       (SELECT max(e.modified_date) FROM sales_order_delivery e
        WHERE e.sales_order_id = d.sales_order_id AND e.batch_id < d.batch_id) AS newest_loaded
FROM sales_order_delivery d
WHERE d.modified_date < (SELECT max(e.modified_date) FROM sales_order_delivery e
                         WHERE e.sales_order_id = d.sales_order_id AND e.batch_id < d.batch_id)
