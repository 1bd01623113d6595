-- Row count of every entity and relationship table written.
SELECT 'entity_person' AS table_name, (SELECT count(*) FROM (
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
)) AS rows
UNION ALL
SELECT 'entity_address' AS table_name, (SELECT count(*) FROM (
WITH src AS (
  SELECT DISTINCT address_id AS k, modified_date AS ts,
         address_line_1 AS address_line_1,
         address_line_2 AS address_line_2,
         city AS address_city,
         postal_code AS address_postal_code
  FROM address),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, address_line_1, address_line_2, address_city, address_postal_code,
         
         row_number() OVER w = 1 OR lag(address_line_1) OVER w IS DISTINCT FROM address_line_1 OR lag(address_line_2) OVER w IS DISTINCT FROM address_line_2 OR lag(address_city) OVER w IS DISTINCT FROM address_city OR lag(address_postal_code) OVER w IS DISTINCT FROM address_postal_code AS opens
  FROM obs
  WINDOW w AS (PARTITION BY k ORDER BY ts))
SELECT k AS address_key, ts AS valid_from,
       lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to, address_line_1, address_line_2, address_city, address_postal_code
FROM marked WHERE opens
)) AS rows
UNION ALL
SELECT 'entity_employee' AS table_name, (SELECT count(*) FROM (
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
)) AS rows
UNION ALL
SELECT 'entity_product' AS table_name, (SELECT count(*) FROM (
WITH src AS (
  SELECT DISTINCT product_id AS k, modified_date AS ts,
         name AS product_name,
         CAST(make_flag AS VARCHAR) AS product_make_flag,
         CAST(finished_goods_flag AS VARCHAR) AS product_finished_goods_flag,
         color AS product_color,
         safety_stock_level AS product_safety_stock_level,
         reorder_point AS product_reorder_point,
         standard_cost AS product_standard_cost,
         list_price AS product_list_price,
         size AS product_size,
         weight AS product_weight,
         days_to_manufacture AS product_days_to_manufacture,
         rtrim(product_line) AS product_line,
         rtrim(class) AS product_class,
         rtrim(style) AS product_style,
         product_number AS product_number,
         sell_start_date AS product_sell_start_date,
         sell_end_date AS product_sell_end_date,
         discontinued_date AS product_discontinued_date
  FROM product),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, product_name, product_make_flag, product_finished_goods_flag, product_color, product_safety_stock_level, product_reorder_point, product_standard_cost, product_list_price, product_size, product_weight, product_days_to_manufacture, product_line, product_class, product_style,
         last_value(product_number) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS product_number,
         last_value(product_sell_start_date) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS product_sell_start_date,
         last_value(product_sell_end_date) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS product_sell_end_date,
         last_value(product_discontinued_date) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS product_discontinued_date,
         row_number() OVER w = 1 OR lag(product_name) OVER w IS DISTINCT FROM product_name OR lag(product_make_flag) OVER w IS DISTINCT FROM product_make_flag OR lag(product_finished_goods_flag) OVER w IS DISTINCT FROM product_finished_goods_flag OR lag(product_color) OVER w IS DISTINCT FROM product_color OR lag(product_safety_stock_level) OVER w IS DISTINCT FROM product_safety_stock_level OR lag(product_reorder_point) OVER w IS DISTINCT FROM product_reorder_point OR lag(product_standard_cost) OVER w IS DISTINCT FROM product_standard_cost OR lag(product_list_price) OVER w IS DISTINCT FROM product_list_price OR lag(product_size) OVER w IS DISTINCT FROM product_size OR lag(product_weight) OVER w IS DISTINCT FROM product_weight OR lag(product_days_to_manufacture) OVER w IS DISTINCT FROM product_days_to_manufacture OR lag(product_line) OVER w IS DISTINCT FROM product_line OR lag(product_class) OVER w IS DISTINCT FROM product_class OR lag(product_style) OVER w IS DISTINCT FROM product_style AS opens
  FROM obs
  WINDOW w AS (PARTITION BY k ORDER BY ts))
SELECT k AS product_key, ts AS valid_from,
       lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to, product_name, product_make_flag, product_finished_goods_flag, product_color, product_safety_stock_level, product_reorder_point, product_standard_cost, product_list_price, product_size, product_weight, product_days_to_manufacture, product_line, product_class, product_style, product_number, product_sell_start_date, product_sell_end_date, product_discontinued_date
FROM marked WHERE opens
)) AS rows
UNION ALL
SELECT 'entity_customer' AS table_name, (SELECT count(*) FROM (
WITH src AS (
  SELECT DISTINCT customer_id AS k, modified_date AS ts,
         concat('AW', lpad(CAST(customer_id AS VARCHAR), 8, '0')) AS customer_account_number
  FROM sales_customer),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts,
         last_value(customer_account_number) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS customer_account_number,
         row_number() OVER w = 1 OR FALSE AS opens
  FROM obs
  WINDOW w AS (PARTITION BY k ORDER BY ts))
SELECT k AS customer_key, ts AS valid_from,
       lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to, customer_account_number
FROM marked WHERE opens
)) AS rows
UNION ALL
SELECT 'entity_store' AS table_name, (SELECT count(*) FROM (
WITH src AS (
  SELECT DISTINCT business_entity_id AS k, modified_date AS ts,
         name AS store_name
  FROM store),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, store_name,
         
         row_number() OVER w = 1 OR lag(store_name) OVER w IS DISTINCT FROM store_name AS opens
  FROM obs
  WINDOW w AS (PARTITION BY k ORDER BY ts))
SELECT k AS store_key, ts AS valid_from,
       lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to, store_name
FROM marked WHERE opens
)) AS rows
UNION ALL
SELECT 'entity_sales_person' AS table_name, (SELECT count(*) FROM (
WITH src AS (
  SELECT DISTINCT business_entity_id AS k, modified_date AS ts,
         sales_quota AS sales_person_sales_quota,
         bonus AS sales_person_bonus,
         commission_pct AS sales_person_commission_pct,
         sales_ytd AS sales_person_sales_ytd,
         sales_last_year AS sales_person_sales_last_year
  FROM sales_person),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, sales_person_sales_quota, sales_person_bonus, sales_person_commission_pct, sales_person_sales_ytd, sales_person_sales_last_year,
         
         row_number() OVER w = 1 OR lag(sales_person_sales_quota) OVER w IS DISTINCT FROM sales_person_sales_quota OR lag(sales_person_bonus) OVER w IS DISTINCT FROM sales_person_bonus OR lag(sales_person_commission_pct) OVER w IS DISTINCT FROM sales_person_commission_pct OR lag(sales_person_sales_ytd) OVER w IS DISTINCT FROM sales_person_sales_ytd OR lag(sales_person_sales_last_year) OVER w IS DISTINCT FROM sales_person_sales_last_year AS opens
  FROM obs
  WINDOW w AS (PARTITION BY k ORDER BY ts))
SELECT k AS sales_person_key, ts AS valid_from,
       lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to, sales_person_sales_quota, sales_person_bonus, sales_person_commission_pct, sales_person_sales_ytd, sales_person_sales_last_year
FROM marked WHERE opens
)) AS rows
UNION ALL
SELECT 'entity_sales_territory' AS table_name, (SELECT count(*) FROM (
WITH src AS (
  SELECT DISTINCT territory_id AS k, modified_date AS ts,
         name AS sales_territory_name,
         country_region_code AS sales_territory_country_region_code,
         "group" AS sales_territory_group
  FROM sales_territory),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, sales_territory_name, sales_territory_country_region_code, sales_territory_group,
         
         row_number() OVER w = 1 OR lag(sales_territory_name) OVER w IS DISTINCT FROM sales_territory_name OR lag(sales_territory_country_region_code) OVER w IS DISTINCT FROM sales_territory_country_region_code OR lag(sales_territory_group) OVER w IS DISTINCT FROM sales_territory_group AS opens
  FROM obs
  WINDOW w AS (PARTITION BY k ORDER BY ts))
SELECT k AS sales_territory_key, ts AS valid_from,
       lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to, sales_territory_name, sales_territory_country_region_code, sales_territory_group
FROM marked WHERE opens
)) AS rows
UNION ALL
SELECT 'entity_sales_order' AS table_name, (SELECT count(*) FROM (
WITH src AS (
  SELECT DISTINCT sales_order_id AS k, modified_date AS ts, revision_number AS w,
         CAST(status AS VARCHAR) AS sales_order_status,
         CAST(online_order_flag AS VARCHAR) AS sales_order_online_order_flag,
         sub_total AS sales_order_sub_total,
         tax_amt AS sales_order_tax_amt,
         freight AS sales_order_freight,
         comment AS sales_order_comment,
         purchase_order_number AS sales_order_purchase_order_number,
         account_number AS sales_order_account_number,
         order_date AS sales_order_order_date,
         due_date AS sales_order_due_date,
         ship_date AS sales_order_ship_date
  FROM sales_order_header),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY w DESC) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, sales_order_status, sales_order_online_order_flag, sales_order_sub_total, sales_order_tax_amt, sales_order_freight, sales_order_comment,
         last_value(sales_order_purchase_order_number) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS sales_order_purchase_order_number,
         last_value(sales_order_account_number) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS sales_order_account_number,
         last_value(sales_order_order_date) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS sales_order_order_date,
         last_value(sales_order_due_date) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS sales_order_due_date,
         last_value(sales_order_ship_date) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS sales_order_ship_date,
         row_number() OVER w = 1 OR lag(sales_order_status) OVER w IS DISTINCT FROM sales_order_status OR lag(sales_order_online_order_flag) OVER w IS DISTINCT FROM sales_order_online_order_flag OR lag(sales_order_sub_total) OVER w IS DISTINCT FROM sales_order_sub_total OR lag(sales_order_tax_amt) OVER w IS DISTINCT FROM sales_order_tax_amt OR lag(sales_order_freight) OVER w IS DISTINCT FROM sales_order_freight OR lag(sales_order_comment) OVER w IS DISTINCT FROM sales_order_comment AS opens
  FROM obs
  WINDOW w AS (PARTITION BY k ORDER BY ts))
SELECT k AS sales_order_key, ts AS valid_from,
       lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to, sales_order_status, sales_order_online_order_flag, sales_order_sub_total, sales_order_tax_amt, sales_order_freight, sales_order_comment, sales_order_purchase_order_number, sales_order_account_number, sales_order_order_date, sales_order_due_date, sales_order_ship_date
FROM marked WHERE opens
)) AS rows
UNION ALL
SELECT 'entity_sales_order_detail' AS table_name, (SELECT count(*) FROM (
WITH src AS (
  SELECT DISTINCT sales_order_detail_id AS k, modified_date AS ts,
         order_qty AS sales_order_detail_order_qty,
         unit_price AS sales_order_detail_unit_price,
         unit_price_discount AS sales_order_detail_unit_price_discount,
         carrier_tracking_number AS sales_order_detail_carrier_tracking_number
  FROM sales_order_detail),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, sales_order_detail_order_qty, sales_order_detail_unit_price, sales_order_detail_unit_price_discount,
         last_value(sales_order_detail_carrier_tracking_number) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS sales_order_detail_carrier_tracking_number,
         row_number() OVER w = 1 OR lag(sales_order_detail_order_qty) OVER w IS DISTINCT FROM sales_order_detail_order_qty OR lag(sales_order_detail_unit_price) OVER w IS DISTINCT FROM sales_order_detail_unit_price OR lag(sales_order_detail_unit_price_discount) OVER w IS DISTINCT FROM sales_order_detail_unit_price_discount AS opens
  FROM obs
  WINDOW w AS (PARTITION BY k ORDER BY ts))
SELECT k AS sales_order_detail_key, ts AS valid_from,
       lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to, sales_order_detail_order_qty, sales_order_detail_unit_price, sales_order_detail_unit_price_discount, sales_order_detail_carrier_tracking_number
FROM marked WHERE opens
)) AS rows
UNION ALL
SELECT 'entity_special_offer' AS table_name, (SELECT count(*) FROM (
WITH src AS (
  SELECT DISTINCT special_offer_id AS k, modified_date AS ts,
         description AS special_offer_description,
         discount_pct AS special_offer_discount_pct,
         type AS special_offer_type,
         category AS special_offer_category,
         min_qty AS special_offer_min_qty,
         max_qty AS special_offer_max_qty,
         start_date AS special_offer_start_date,
         end_date AS special_offer_end_date
  FROM special_offer),
obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, ts ORDER BY 1) AS rn FROM src) WHERE rn = 1),
marked AS (
  SELECT k, ts, special_offer_description, special_offer_discount_pct, special_offer_type, special_offer_category, special_offer_min_qty, special_offer_max_qty,
         last_value(special_offer_start_date) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS special_offer_start_date,
         last_value(special_offer_end_date) OVER (PARTITION BY k ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS special_offer_end_date,
         row_number() OVER w = 1 OR lag(special_offer_description) OVER w IS DISTINCT FROM special_offer_description OR lag(special_offer_discount_pct) OVER w IS DISTINCT FROM special_offer_discount_pct OR lag(special_offer_type) OVER w IS DISTINCT FROM special_offer_type OR lag(special_offer_category) OVER w IS DISTINCT FROM special_offer_category OR lag(special_offer_min_qty) OVER w IS DISTINCT FROM special_offer_min_qty OR lag(special_offer_max_qty) OVER w IS DISTINCT FROM special_offer_max_qty AS opens
  FROM obs
  WINDOW w AS (PARTITION BY k ORDER BY ts))
SELECT k AS special_offer_key, ts AS valid_from,
       lead(ts) OVER (PARTITION BY k ORDER BY ts) AS valid_to, special_offer_description, special_offer_discount_pct, special_offer_type, special_offer_category, special_offer_min_qty, special_offer_max_qty, special_offer_start_date, special_offer_end_date
FROM marked WHERE opens
)) AS rows
UNION ALL
SELECT 'rel_employee_person' AS table_name, (SELECT count(*) FROM (
WITH src AS (
  SELECT DISTINCT business_entity_id AS k, modified_date AS ts, business_entity_id AS tgt
  FROM employee),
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
)) AS rows
UNION ALL
SELECT 'rel_sales_person_employee' AS table_name, (SELECT count(*) FROM (
WITH src AS (
  SELECT DISTINCT business_entity_id AS k, modified_date AS ts, business_entity_id AS tgt
  FROM sales_person),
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
)) AS rows
UNION ALL
SELECT 'rel_order_customer' AS table_name, (SELECT count(*) FROM (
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
)) AS rows
UNION ALL
SELECT 'rel_order_sales_person' AS table_name, (SELECT count(*) FROM (
WITH src AS (
  SELECT DISTINCT sales_order_id AS k, modified_date AS ts, revision_number AS w, sales_person_id AS tgt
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
)) AS rows
UNION ALL
SELECT 'rel_order_territory' AS table_name, (SELECT count(*) FROM (
WITH src AS (
  SELECT DISTINCT sales_order_id AS k, modified_date AS ts, revision_number AS w, territory_id AS tgt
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
)) AS rows
UNION ALL
SELECT 'rel_order_bill_address' AS table_name, (SELECT count(*) FROM (
WITH src AS (
  SELECT DISTINCT sales_order_id AS k, modified_date AS ts, revision_number AS w, bill_to_address_id AS tgt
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
)) AS rows
UNION ALL
SELECT 'rel_order_ship_address' AS table_name, (SELECT count(*) FROM (
WITH src AS (
  SELECT DISTINCT sales_order_id AS k, modified_date AS ts, revision_number AS w, ship_to_address_id AS tgt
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
)) AS rows
UNION ALL
SELECT 'rel_detail_order' AS table_name, (SELECT count(*) FROM (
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
)) AS rows
UNION ALL
SELECT 'rel_detail_product' AS table_name, (SELECT count(*) FROM (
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
)) AS rows
UNION ALL
SELECT 'rel_detail_offer' AS table_name, (SELECT count(*) FROM (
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
)) AS rows
UNION ALL
SELECT 'rel_customer_person' AS table_name, (SELECT count(*) FROM (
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
)) AS rows
UNION ALL
SELECT 'rel_customer_store' AS table_name, (SELECT count(*) FROM (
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
)) AS rows
UNION ALL
SELECT 'rel_customer_territory' AS table_name, (SELECT count(*) FROM (
WITH src AS (
  SELECT DISTINCT customer_id AS k, modified_date AS ts, territory_id AS tgt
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
)) AS rows
UNION ALL
SELECT 'rel_store_sales_person' AS table_name, (SELECT count(*) FROM (
WITH src AS (
  SELECT DISTINCT business_entity_id AS k, modified_date AS ts, sales_person_id AS tgt
  FROM store),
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
)) AS rows
UNION ALL
SELECT 'rel_sales_person_territory' AS table_name, (SELECT count(*) FROM (
WITH src AS (
  SELECT DISTINCT business_entity_id AS k, modified_date AS ts, territory_id AS tgt
  FROM sales_person),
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
)) AS rows
