-- Lines per product and order year against the list price valid on the order date.
WITH latest AS (
  SELECT * FROM (
    SELECT h.*, row_number() OVER (PARTITION BY sales_order_id
                                   ORDER BY modified_date DESC, revision_number DESC) AS rn
    FROM sales_order_header h) WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM sales_order_detail),
dated AS (SELECT l.*, o.order_date FROM lines l JOIN latest o USING (sales_order_id)),
r AS (
  SELECT DISTINCT product_id AS k, start_date AS s, end_date + INTERVAL 1 DAY AS e, list_price AS v
  FROM product_list_price_history),
pts AS (SELECT k, s AS b FROM r UNION SELECT k, e FROM r WHERE e IS NOT NULL),
cov AS (
  SELECT p.k, p.b, r.v,
         row_number() OVER (PARTITION BY p.k, p.b ORDER BY r.s DESC, r.v DESC) AS rn
  FROM pts p JOIN r ON r.k = p.k AND r.s <= p.b AND (r.e IS NULL OR p.b < r.e)),
at_b AS (SELECT p.k, p.b, c.v FROM pts p LEFT JOIN cov c ON c.k = p.k AND c.b = p.b AND c.rn = 1),
seg AS (SELECT k, b, v, lead(b) OVER (PARTITION BY k ORDER BY b) AS nb FROM at_b)
SELECT d.product_id, CAST(year(d.order_date) AS INTEGER) AS order_year,
       count(*) AS lines,
       CAST(sum(d.order_qty) AS BIGINT) AS quantity,
       CAST(sum(CAST(d.unit_price * CAST(d.order_qty AS DECIMAL(5,0)) AS DECIMAL(25,4))
                * CAST(1 - d.unit_price_discount AS DECIMAL(12,4))) AS DECIMAL(38,8)) AS revenue,
       count(*) FILTER (WHERE d.unit_price < s.v) AS lines_below_list,
       count(*) FILTER (WHERE s.v IS NULL) AS lines_without_list
FROM dated d
LEFT JOIN seg s ON s.k = d.product_id AND s.b <= d.order_date AND (s.nb IS NULL OR d.order_date < s.nb)
GROUP BY 1, 2
