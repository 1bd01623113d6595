-- Versions of the person entity: one per key and change of tracked values.
WITH src AS (
  SELECT DISTINCT business_entity_id AS k, modified_date AS ts,
         rtrim(person_type) AS person_type,
         title AS person_title,
         first_name AS person_first_name,
         middle_name AS person_middle_name,
         last_name AS person_last_name,
         suffix AS person_suffix,
         email_promotion AS person_email_promotion
  FROM person),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, person_type, person_title, person_first_name, person_middle_name, person_last_name, person_suffix, person_email_promotion,
         
         row_number() OVER w = 1 OR lag(person_type) OVER w IS DISTINCT FROM person_type OR lag(person_title) OVER w IS DISTINCT FROM person_title OR lag(person_first_name) OVER w IS DISTINCT FROM person_first_name OR lag(person_middle_name) OVER w IS DISTINCT FROM person_middle_name OR lag(person_last_name) OVER w IS DISTINCT FROM person_last_name OR lag(person_suffix) OVER w IS DISTINCT FROM person_suffix OR lag(person_email_promotion) OVER w IS DISTINCT FROM person_email_promotion AS opens
  FROM obs
  WINDOW w AS (PARTITION BY k ORDER BY ts))
SELECT k AS person_key, ts AS valid_from,
       lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to, person_type, person_title, person_first_name, person_middle_name, person_last_name, person_suffix, person_email_promotion
FROM marked WHERE opens
