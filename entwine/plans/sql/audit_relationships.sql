-- Dangling targets, targets dated after the edge and overlapping versions, per relationship.
WITH e_rel_order_customer AS (
WITH src AS (
  SELECT DISTINCT sales_order_id AS k, modified_date AS ts, revision_number AS w, customer_id AS tgt
  FROM sales_order_header),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY w DESC) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, tgt,
         row_number() OVER w = 1 OR lag(tgt) OVER w IS DISTINCT FROM tgt AS opens
  FROM obs WINDOW w AS (PARTITION BY k ORDER BY ts)),
v AS (
  SELECT k, tgt, ts AS valid_from, lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to
  FROM marked WHERE opens)
SELECT k AS source_key, tgt AS target_key, valid_from, valid_to FROM v WHERE tgt IS NOT NULL
),
e_rel_detail_order AS (
WITH src AS (
  SELECT DISTINCT sales_order_detail_id AS k, modified_date AS ts, sales_order_id AS tgt
  FROM sales_order_detail),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, tgt,
         row_number() OVER w = 1 OR lag(tgt) OVER w IS DISTINCT FROM tgt AS opens
  FROM obs WINDOW w AS (PARTITION BY k ORDER BY ts)),
v AS (
  SELECT k, tgt, ts AS valid_from, lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to
  FROM marked WHERE opens)
SELECT k AS source_key, tgt AS target_key, valid_from, valid_to FROM v WHERE tgt IS NOT NULL
),
e_rel_detail_product AS (
WITH src AS (
  SELECT DISTINCT sales_order_detail_id AS k, modified_date AS ts, product_id AS tgt
  FROM sales_order_detail),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, tgt,
         row_number() OVER w = 1 OR lag(tgt) OVER w IS DISTINCT FROM tgt AS opens
  FROM obs WINDOW w AS (PARTITION BY k ORDER BY ts)),
v AS (
  SELECT k, tgt, ts AS valid_from, lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to
  FROM marked WHERE opens)
SELECT k AS source_key, tgt AS target_key, valid_from, valid_to FROM v WHERE tgt IS NOT NULL
),
e_rel_detail_offer AS (
WITH src AS (
  SELECT DISTINCT sales_order_detail_id AS k, modified_date AS ts, special_offer_id AS tgt
  FROM sales_order_detail),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, tgt,
         row_number() OVER w = 1 OR lag(tgt) OVER w IS DISTINCT FROM tgt AS opens
  FROM obs WINDOW w AS (PARTITION BY k ORDER BY ts)),
v AS (
  SELECT k, tgt, ts AS valid_from, lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to
  FROM marked WHERE opens)
SELECT k AS source_key, tgt AS target_key, valid_from, valid_to FROM v WHERE tgt IS NOT NULL
),
e_rel_customer_person AS (
WITH src AS (
  SELECT DISTINCT customer_id AS k, modified_date AS ts, person_id AS tgt
  FROM sales_customer),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, tgt,
         row_number() OVER w = 1 OR lag(tgt) OVER w IS DISTINCT FROM tgt AS opens
  FROM obs WINDOW w AS (PARTITION BY k ORDER BY ts)),
v AS (
  SELECT k, tgt, ts AS valid_from, lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to
  FROM marked WHERE opens)
SELECT k AS source_key, tgt AS target_key, valid_from, valid_to FROM v WHERE tgt IS NOT NULL
),
e_rel_customer_store AS (
WITH src AS (
  SELECT DISTINCT customer_id AS k, modified_date AS ts, store_id AS tgt
  FROM sales_customer),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, tgt,
         row_number() OVER w = 1 OR lag(tgt) OVER w IS DISTINCT FROM tgt AS opens
  FROM obs WINDOW w AS (PARTITION BY k ORDER BY ts)),
v AS (
  SELECT k, tgt, ts AS valid_from, lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to
  FROM marked WHERE opens)
SELECT k AS source_key, tgt AS target_key, valid_from, valid_to FROM v WHERE tgt IS NOT NULL
)
SELECT 'rel_order_customer' AS relationship,
       (SELECT count(*) FROM e_rel_order_customer) AS edges,
       (SELECT count(*) FROM e_rel_order_customer e WHERE NOT EXISTS (SELECT 1 FROM sales_customer t WHERE t.customer_id = e.target_key)) AS dangling,
       (SELECT count(*) FROM e_rel_order_customer e JOIN (SELECT customer_id AS k, min(modified_date) AS f FROM sales_customer GROUP BY 1) t
          ON t.k = e.target_key WHERE e.valid_from < t.f) AS before_target,
       (SELECT count(DISTINCT a.source_key) FROM e_rel_order_customer a JOIN e_rel_order_customer b
          ON a.source_key = b.source_key AND a.valid_from < b.valid_from
         AND (a.valid_to IS NULL OR a.valid_to > b.valid_from)) AS overlapping
UNION ALL
SELECT 'rel_detail_order' AS relationship,
       (SELECT count(*) FROM e_rel_detail_order) AS edges,
       (SELECT count(*) FROM e_rel_detail_order e WHERE NOT EXISTS (SELECT 1 FROM sales_order_header t WHERE t.sales_order_id = e.target_key)) AS dangling,
       (SELECT count(*) FROM e_rel_detail_order e JOIN (SELECT sales_order_id AS k, min(modified_date) AS f FROM sales_order_header GROUP BY 1) t
          ON t.k = e.target_key WHERE e.valid_from < t.f) AS before_target,
       (SELECT count(DISTINCT a.source_key) FROM e_rel_detail_order a JOIN e_rel_detail_order b
          ON a.source_key = b.source_key AND a.valid_from < b.valid_from
         AND (a.valid_to IS NULL OR a.valid_to > b.valid_from)) AS overlapping
UNION ALL
SELECT 'rel_detail_product' AS relationship,
       (SELECT count(*) FROM e_rel_detail_product) AS edges,
       (SELECT count(*) FROM e_rel_detail_product e WHERE NOT EXISTS (SELECT 1 FROM product t WHERE t.product_id = e.target_key)) AS dangling,
       (SELECT count(*) FROM e_rel_detail_product e JOIN (SELECT product_id AS k, min(modified_date) AS f FROM product GROUP BY 1) t
          ON t.k = e.target_key WHERE e.valid_from < t.f) AS before_target,
       (SELECT count(DISTINCT a.source_key) FROM e_rel_detail_product a JOIN e_rel_detail_product b
          ON a.source_key = b.source_key AND a.valid_from < b.valid_from
         AND (a.valid_to IS NULL OR a.valid_to > b.valid_from)) AS overlapping
UNION ALL
SELECT 'rel_detail_offer' AS relationship,
       (SELECT count(*) FROM e_rel_detail_offer) AS edges,
       (SELECT count(*) FROM e_rel_detail_offer e WHERE NOT EXISTS (SELECT 1 FROM special_offer t WHERE t.special_offer_id = e.target_key)) AS dangling,
       (SELECT count(*) FROM e_rel_detail_offer e JOIN (SELECT special_offer_id AS k, min(modified_date) AS f FROM special_offer GROUP BY 1) t
          ON t.k = e.target_key WHERE e.valid_from < t.f) AS before_target,
       (SELECT count(DISTINCT a.source_key) FROM e_rel_detail_offer a JOIN e_rel_detail_offer b
          ON a.source_key = b.source_key AND a.valid_from < b.valid_from
         AND (a.valid_to IS NULL OR a.valid_to > b.valid_from)) AS overlapping
UNION ALL
SELECT 'rel_customer_person' AS relationship,
       (SELECT count(*) FROM e_rel_customer_person) AS edges,
       (SELECT count(*) FROM e_rel_customer_person e WHERE NOT EXISTS (SELECT 1 FROM person t WHERE t.business_entity_id = e.target_key)) AS dangling,
       (SELECT count(*) FROM e_rel_customer_person e JOIN (SELECT business_entity_id AS k, min(modified_date) AS f FROM person GROUP BY 1) t
          ON t.k = e.target_key WHERE e.valid_from < t.f) AS before_target,
       (SELECT count(DISTINCT a.source_key) FROM e_rel_customer_person a JOIN e_rel_customer_person b
          ON a.source_key = b.source_key AND a.valid_from < b.valid_from
         AND (a.valid_to IS NULL OR a.valid_to > b.valid_from)) AS overlapping
UNION ALL
SELECT 'rel_customer_store' AS relationship,
       (SELECT count(*) FROM e_rel_customer_store) AS edges,
       (SELECT count(*) FROM e_rel_customer_store e WHERE NOT EXISTS (SELECT 1 FROM store t WHERE t.business_entity_id = e.target_key)) AS dangling,
       (SELECT count(*) FROM e_rel_customer_store e JOIN (SELECT business_entity_id AS k, min(modified_date) AS f FROM store GROUP BY 1) t
          ON t.k = e.target_key WHERE e.valid_from < t.f) AS before_target,
       (SELECT count(DISTINCT a.source_key) FROM e_rel_customer_store a JOIN e_rel_customer_store b
          ON a.source_key = b.source_key AND a.valid_from < b.valid_from
         AND (a.valid_to IS NULL OR a.valid_to > b.valid_from)) AS overlapping
