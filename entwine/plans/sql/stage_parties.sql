-- Violations per rule of a stage parties run, zero counts included.
SELECT 'address' AS table_name, 'not_null:address_id' AS rule, count(*) FILTER (WHERE address_id IS NULL) AS violations FROM address
UNION ALL
SELECT 'address' AS table_name, 'not_null:address_line_1' AS rule, count(*) FILTER (WHERE address_line_1 IS NULL) AS violations FROM address
UNION ALL
SELECT 'address' AS table_name, 'not_null:city' AS rule, count(*) FILTER (WHERE city IS NULL) AS violations FROM address
UNION ALL
SELECT 'address' AS table_name, 'not_null:state_province_id' AS rule, count(*) FILTER (WHERE state_province_id IS NULL) AS violations FROM address
UNION ALL
SELECT 'address' AS table_name, 'not_null:postal_code' AS rule, count(*) FILTER (WHERE postal_code IS NULL) AS violations FROM address
UNION ALL
SELECT 'address' AS table_name, 'not_null:rowguid' AS rule, count(*) FILTER (WHERE rowguid IS NULL) AS violations FROM address
UNION ALL
SELECT 'address' AS table_name, 'not_null:modified_date' AS rule, count(*) FILTER (WHERE modified_date IS NULL) AS violations FROM address
UNION ALL
SELECT 'address' AS table_name, 'text_fit:address_line_1' AS rule, count(*) FILTER (WHERE length(address_line_1) > 60) AS violations FROM address
UNION ALL
SELECT 'address' AS table_name, 'text_fit:address_line_2' AS rule, count(*) FILTER (WHERE length(address_line_2) > 60) AS violations FROM address
UNION ALL
SELECT 'address' AS table_name, 'text_fit:city' AS rule, count(*) FILTER (WHERE length(city) > 30) AS violations FROM address
UNION ALL
SELECT 'address' AS table_name, 'text_fit:postal_code' AS rule, count(*) FILTER (WHERE length(postal_code) > 15) AS violations FROM address
UNION ALL
SELECT 'address' AS table_name, 'text_fit:spatial_location' AS rule, count(*) FILTER (WHERE length(spatial_location) > 44) AS violations FROM address
