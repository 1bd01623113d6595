-- Status intervals per order: a new interval whenever the status changes.
WITH obs AS (
  SELECT * FROM (SELECT sales_order_id, modified_date, CAST(status AS VARCHAR) AS status,
                        row_number() OVER (PARTITION BY sales_order_id, modified_date
                                           ORDER BY revision_number DESC) AS rn
                 FROM sales_order_header) WHERE rn = 1),
marked AS (
  SELECT *, row_number() OVER w = 1 OR lag(status) OVER w IS DISTINCT FROM status AS opens
  FROM obs WINDOW w AS (PARTITION BY sales_order_id ORDER BY modified_date))
SELECT sales_order_id, status, modified_date AS valid_from,
       lead(modified_date) OVER (PARTITION BY sales_order_id ORDER BY modified_date) AS valid_to
FROM marked WHERE opens
