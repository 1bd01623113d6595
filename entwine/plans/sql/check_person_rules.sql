-- Person rows breaking the e-mail preference or person type rule.
SELECT business_entity_id, modified_date, rule FROM (
  SELECT business_entity_id, modified_date, unnest([
    CASE WHEN NOT coalesce(email_promotion BETWEEN 0 AND 2, TRUE) THEN 'email_promotion' END,
    CASE WHEN NOT coalesce(upper(rtrim(person_type)) IN ('SC', 'VC', 'IN', 'EM', 'SP', 'GC'), TRUE)
         THEN 'person_type' END]) AS rule
  FROM person)
WHERE rule IS NOT NULL
