-- First in-process observation to first later shipped observation, per order.
WITH obs AS (
  SELECT * FROM (
    SELECT h.*, row_number() OVER (PARTITION BY sales_order_id, modified_date
                                   ORDER BY revision_number DESC) AS rn
    FROM sales_order_header h) WHERE rn = 1),
ip AS (SELECT sales_order_id, min(modified_date) AS in_process_at
       FROM obs WHERE status IN (1, 2) GROUP BY 1),
sh AS (SELECT o.sales_order_id, min(o.modified_date) AS shipped_at
       FROM obs o JOIN ip USING (sales_order_id)
       WHERE o.status = 5 AND o.modified_date > ip.in_process_at GROUP BY 1)
SELECT sales_order_id, in_process_at, shipped_at,
       CAST(floor((epoch_us(shipped_at) - epoch_us(in_process_at)) / 86400000000.0) AS INTEGER) AS days
FROM ip JOIN sh USING (sales_order_id)
