-- Violations per rule of a stage person run, zero counts included.
SELECT 'person' AS table_name, 'check:email_promotion' AS rule, count(*) FILTER (WHERE NOT coalesce(email_promotion BETWEEN 0 AND 2, TRUE)) AS violations FROM person
UNION ALL
SELECT 'person' AS table_name, 'check:person_type' AS rule, count(*) FILTER (WHERE NOT coalesce(upper(rtrim(person_type)) IN ('SC','VC','IN','EM','SP','GC'), TRUE)) AS violations FROM person
UNION ALL
SELECT 'person' AS table_name, 'text_fit:title' AS rule, count(*) FILTER (WHERE length(title) > 8) AS violations FROM person
UNION ALL
SELECT 'person' AS table_name, 'text_fit:first_name' AS rule, count(*) FILTER (WHERE length(first_name) > 50) AS violations FROM person
UNION ALL
SELECT 'person' AS table_name, 'text_fit:middle_name' AS rule, count(*) FILTER (WHERE length(middle_name) > 50) AS violations FROM person
UNION ALL
SELECT 'person' AS table_name, 'text_fit:last_name' AS rule, count(*) FILTER (WHERE length(last_name) > 50) AS violations FROM person
UNION ALL
SELECT 'person' AS table_name, 'text_fit:suffix' AS rule, count(*) FILTER (WHERE length(suffix) > 10) AS violations FROM person
