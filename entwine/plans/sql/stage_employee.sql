-- Violations per rule of a stage employee run, zero counts included.
SELECT 'employee' AS table_name, 'check:birth_date' AS rule, count(*) FILTER (WHERE NOT coalesce(CAST(birth_date AS TIMESTAMP) BETWEEN TIMESTAMP '1930-01-01' AND TIMESTAMP '2025-01-01' - INTERVAL 18 YEAR, TRUE)) AS violations FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'check:marital_status' AS rule, count(*) FILTER (WHERE NOT coalesce(upper(rtrim(marital_status)) IN ('M','S'), TRUE)) AS violations FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'check:hire_date' AS rule, count(*) FILTER (WHERE NOT coalesce(CAST(hire_date AS TIMESTAMP) BETWEEN TIMESTAMP '1996-07-01' AND TIMESTAMP '2025-01-01' + INTERVAL 1 DAY, TRUE)) AS violations FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'check:gender' AS rule, count(*) FILTER (WHERE NOT coalesce(upper(rtrim(gender)) IN ('M','F'), TRUE)) AS violations FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'check:vacation_hours' AS rule, count(*) FILTER (WHERE NOT coalesce(vacation_hours BETWEEN -40 AND 240, TRUE)) AS violations FROM employee
UNION ALL
SELECT 'employee' AS table_name, 'check:sick_leave_hours' AS rule, count(*) FILTER (WHERE NOT coalesce(sick_leave_hours BETWEEN 0 AND 120, TRUE)) AS violations FROM employee
