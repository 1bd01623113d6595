-- Offers, price history rows, sales people and territories breaking a value rule.
SELECT table_name, row_key, rule FROM (
  SELECT 'special_offer' AS table_name, special_offer_id AS row_key, unnest([
    CASE WHEN NOT coalesce(end_date >= start_date, TRUE) THEN 'end_date' END,
    CASE WHEN NOT coalesce(discount_pct >= 0, TRUE) THEN 'discount_pct' END,
    CASE WHEN NOT coalesce(min_qty >= 0, TRUE) THEN 'min_qty' END,
    CASE WHEN NOT coalesce(max_qty >= 0, TRUE) THEN 'max_qty' END]) AS rule
  FROM special_offer
  UNION ALL
  SELECT 'product_list_price_history', product_id, unnest([
    CASE WHEN NOT coalesce(end_date >= start_date, TRUE) THEN 'end_date' END,
    CASE WHEN NOT coalesce(list_price > 0, TRUE) THEN 'list_price' END])
  FROM product_list_price_history
  UNION ALL
  SELECT 'sales_person', business_entity_id, unnest([
    CASE WHEN NOT coalesce(sales_quota > 0, TRUE) THEN 'sales_quota' END,
    CASE WHEN NOT coalesce(bonus >= 0, TRUE) THEN 'bonus' END,
    CASE WHEN NOT coalesce(commission_pct >= 0, TRUE) THEN 'commission_pct' END,
    CASE WHEN NOT coalesce(sales_ytd >= 0, TRUE) THEN 'sales_ytd' END,
    CASE WHEN NOT coalesce(sales_last_year >= 0, TRUE) THEN 'sales_last_year' END])
  FROM sales_person
  UNION ALL
  SELECT 'sales_territory', territory_id, unnest([
    CASE WHEN NOT coalesce(sales_ytd >= 0, TRUE) THEN 'sales_ytd' END,
    CASE WHEN NOT coalesce(sales_last_year >= 0, TRUE) THEN 'sales_last_year' END,
    CASE WHEN NOT coalesce(cost_ytd >= 0, TRUE) THEN 'cost_ytd' END,
    CASE WHEN NOT coalesce(cost_last_year >= 0, TRUE) THEN 'cost_last_year' END])
  FROM sales_territory)
WHERE rule IS NOT NULL
