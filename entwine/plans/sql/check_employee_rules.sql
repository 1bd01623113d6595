-- Employees breaking a staff rule, with the clock at 2025-01-01 00:00.
SELECT business_entity_id, rule FROM (
  SELECT business_entity_id, unnest([
    CASE WHEN NOT coalesce(CAST(birth_date AS TIMESTAMP) BETWEEN TIMESTAMP '1930-01-01'
                           AND TIMESTAMP '2025-01-01' - INTERVAL 18 YEAR, TRUE) THEN 'birth_date' END,
    CASE WHEN NOT coalesce(upper(rtrim(marital_status)) IN ('M', 'S'), TRUE) THEN 'marital_status' END,
    CASE WHEN NOT coalesce(CAST(hire_date AS TIMESTAMP) BETWEEN TIMESTAMP '1996-07-01'
                           AND TIMESTAMP '2025-01-01' + INTERVAL 1 DAY, TRUE) THEN 'hire_date' END,
    CASE WHEN NOT coalesce(upper(rtrim(gender)) IN ('M', 'F'), TRUE) THEN 'gender' END,
    CASE WHEN NOT coalesce(vacation_hours BETWEEN -40 AND 240, TRUE) THEN 'vacation_hours' END,
    CASE WHEN NOT coalesce(sick_leave_hours BETWEEN 0 AND 120, TRUE) THEN 'sick_leave_hours' END]) AS rule
  FROM employee)
WHERE rule IS NOT NULL
