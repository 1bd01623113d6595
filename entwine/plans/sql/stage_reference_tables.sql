-- Violations per rule of a stage reference tables run, zero counts included.
SELECT 'special_offer' AS table_name, 'check:end_date' AS rule, count(*) FILTER (WHERE NOT coalesce(end_date >= start_date, TRUE)) AS violations FROM special_offer
UNION ALL
SELECT 'special_offer' AS table_name, 'check:discount_pct' AS rule, count(*) FILTER (WHERE NOT coalesce(discount_pct >= 0, TRUE)) AS violations FROM special_offer
UNION ALL
SELECT 'special_offer' AS table_name, 'check:min_qty' AS rule, count(*) FILTER (WHERE NOT coalesce(min_qty >= 0, TRUE)) AS violations FROM special_offer
UNION ALL
SELECT 'special_offer' AS table_name, 'check:max_qty' AS rule, count(*) FILTER (WHERE NOT coalesce(max_qty >= 0, TRUE)) AS violations FROM special_offer
UNION ALL
SELECT 'product_list_price_history' AS table_name, 'check:end_date' AS rule, count(*) FILTER (WHERE NOT coalesce(end_date >= start_date, TRUE)) AS violations FROM product_list_price_history
UNION ALL
SELECT 'product_list_price_history' AS table_name, 'check:list_price' AS rule, count(*) FILTER (WHERE NOT coalesce(list_price > 0, TRUE)) AS violations FROM product_list_price_history
UNION ALL
SELECT 'sales_person' AS table_name, 'check:sales_quota' AS rule, count(*) FILTER (WHERE NOT coalesce(sales_quota > 0, TRUE)) AS violations FROM sales_person
UNION ALL
SELECT 'sales_person' AS table_name, 'check:bonus' AS rule, count(*) FILTER (WHERE NOT coalesce(bonus >= 0, TRUE)) AS violations FROM sales_person
UNION ALL
SELECT 'sales_person' AS table_name, 'check:commission_pct' AS rule, count(*) FILTER (WHERE NOT coalesce(commission_pct >= 0, TRUE)) AS violations FROM sales_person
UNION ALL
SELECT 'sales_person' AS table_name, 'check:sales_ytd' AS rule, count(*) FILTER (WHERE NOT coalesce(sales_ytd >= 0, TRUE)) AS violations FROM sales_person
UNION ALL
SELECT 'sales_person' AS table_name, 'check:sales_last_year' AS rule, count(*) FILTER (WHERE NOT coalesce(sales_last_year >= 0, TRUE)) AS violations FROM sales_person
UNION ALL
SELECT 'sales_territory' AS table_name, 'check:sales_ytd' AS rule, count(*) FILTER (WHERE NOT coalesce(sales_ytd >= 0, TRUE)) AS violations FROM sales_territory
UNION ALL
SELECT 'sales_territory' AS table_name, 'check:sales_last_year' AS rule, count(*) FILTER (WHERE NOT coalesce(sales_last_year >= 0, TRUE)) AS violations FROM sales_territory
UNION ALL
SELECT 'sales_territory' AS table_name, 'check:cost_ytd' AS rule, count(*) FILTER (WHERE NOT coalesce(cost_ytd >= 0, TRUE)) AS violations FROM sales_territory
UNION ALL
SELECT 'sales_territory' AS table_name, 'check:cost_last_year' AS rule, count(*) FILTER (WHERE NOT coalesce(cost_last_year >= 0, TRUE)) AS violations FROM sales_territory
