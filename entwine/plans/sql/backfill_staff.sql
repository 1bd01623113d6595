-- Employees by hire date; sales people by their employee's earliest hire date.
SELECT 'employee' AS table_name, business_entity_id, CAST(hire_date AS TIMESTAMP) AS modified_date FROM employee
UNION ALL
SELECT 'sales_person', s.business_entity_id,
       coalesce((SELECT min(CAST(e.hire_date AS TIMESTAMP)) FROM employee e
                 WHERE e.business_entity_id = s.business_entity_id), s.modified_date)
FROM sales_person s
