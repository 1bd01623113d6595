-- Each line dated by the earliest order date of its order's header rows, else its own.
SELECT d.sales_order_detail_id, d.sales_order_id,
       coalesce((SELECT min(h.order_date) FROM sales_order_header h
                 WHERE h.sales_order_id = d.sales_order_id), d.modified_date) AS modified_date
FROM sales_order_detail d
