-- Edges of rel_customer_person: versions of the target key, NULL targets removed.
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
