-- Start and end milestones of each order as long rows.
WITH obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sales_order_id, modified_date
                                              ORDER BY revision_number DESC) AS rn
                 FROM sales_order_header) WHERE rn = 1),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sales_order_id ORDER BY modified_date DESC) AS rn2
                 FROM obs) WHERE rn2 = 1)
SELECT sales_order_id, 'order_date' AS attribute, 'start' AS kind, order_date AS ts FROM latest WHERE order_date IS NOT NULL
UNION ALL
SELECT sales_order_id, 'due_date', 'end', due_date FROM latest WHERE due_date IS NOT NULL
UNION ALL
SELECT sales_order_id, 'ship_date', 'end', ship_date FROM latest WHERE ship_date IS NOT NULL
