-- Attributes kept without history, from each order's latest observation.
WITH obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sales_order_id, modified_date
                                              ORDER BY revision_number DESC) AS rn
                 FROM sales_order_header) WHERE rn = 1),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sales_order_id ORDER BY modified_date DESC) AS rn2
                 FROM obs) WHERE rn2 = 1)
SELECT sales_order_id, purchase_order_number, account_number, order_date, due_date, ship_date FROM latest
