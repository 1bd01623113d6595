-- Non-overlapping list price timeline per product: at each boundary the covering row
-- with the latest start (then the higher price) wins; equal neighbours merge.
WITH r AS (
  SELECT DISTINCT product_id AS k, start_date AS s, end_date + INTERVAL 1 DAY AS e, list_price AS v
  FROM product_list_price_history),
pts AS (SELECT k, s AS b FROM r UNION SELECT k, e FROM r WHERE e IS NOT NULL),
cov AS (
  SELECT p.k, p.b, r.v,
         row_number() OVER (PARTITION BY p.k, p.b ORDER BY r.s DESC, r.v DESC) AS rn
  FROM pts p JOIN r ON r.k = p.k AND r.s <= p.b AND (r.e IS NULL OR p.b < r.e)),
at_b AS (SELECT p.k, p.b, c.v FROM pts p LEFT JOIN cov c ON c.k = p.k AND c.b = p.b AND c.rn = 1),
seg AS (
  SELECT k, b, v, lead(b) OVER (PARTITION BY k ORDER BY b) AS nb,
         lag(v) OVER (PARTITION BY k ORDER BY b) AS pv
  FROM at_b),
isl AS (
  SELECT *, sum(CASE WHEN pv IS NOT DISTINCT FROM v THEN 0 ELSE 1 END)
              OVER (PARTITION BY k ORDER BY b) AS g
  FROM seg)
SELECT k AS product_id, min(b) AS valid_from,
       CASE WHEN bool_or(nb IS NULL) THEN NULL ELSE max(nb) END AS valid_to,
       v AS list_price
FROM isl WHERE v IS NOT NULL
GROUP BY k, g, v
