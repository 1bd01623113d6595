-- Versions of the employee entity: one per key and change of tracked values.
WITH src AS (
  SELECT DISTINCT business_entity_id AS k, modified_date AS ts,
         login_id AS employee_login_id,
         job_title AS employee_job_title,
         rtrim(marital_status) AS employee_marital_status,
         rtrim(gender) AS employee_gender,
         CAST(salaried_flag AS VARCHAR) AS employee_salaried_flag,
         vacation_hours AS employee_vacation_hours,
         sick_leave_hours AS employee_sick_leave_hours,
         CAST(current_flag AS VARCHAR) AS employee_current_flag,
         national_id_number AS employee_national_id_number,
         CAST(birth_date AS TIMESTAMP) AS employee_birth_date,
         CAST(hire_date AS TIMESTAMP) AS employee_hire_date
  FROM employee),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, employee_login_id, employee_job_title, employee_marital_status, employee_gender, employee_salaried_flag, employee_vacation_hours, employee_sick_leave_hours, employee_current_flag,
         last_value(employee_national_id_number) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS employee_national_id_number,
         last_value(employee_birth_date) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS employee_birth_date,
         last_value(employee_hire_date) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS employee_hire_date,
         row_number() OVER w = 1 OR lag(employee_login_id) OVER w IS DISTINCT FROM employee_login_id OR lag(employee_job_title) OVER w IS DISTINCT FROM employee_job_title OR lag(employee_marital_status) OVER w IS DISTINCT FROM employee_marital_status OR lag(employee_gender) OVER w IS DISTINCT FROM employee_gender OR lag(employee_salaried_flag) OVER w IS DISTINCT FROM employee_salaried_flag OR lag(employee_vacation_hours) OVER w IS DISTINCT FROM employee_vacation_hours OR lag(employee_sick_leave_hours) OVER w IS DISTINCT FROM employee_sick_leave_hours OR lag(employee_current_flag) OVER w IS DISTINCT FROM employee_current_flag AS opens
  FROM obs
  WINDOW w AS (PARTITION BY k ORDER BY ts))
SELECT k AS employee_key, ts AS valid_from,
       lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to, employee_login_id, employee_job_title, employee_marital_status, employee_gender, employee_salaried_flag, employee_vacation_hours, employee_sick_leave_hours, employee_current_flag, employee_national_id_number, employee_birth_date, employee_hire_date
FROM marked WHERE opens
