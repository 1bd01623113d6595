-- Every territory dated by the first sales order overall.
SELECT territory_id, (SELECT min(order_date) FROM sales_order_header) AS modified_date FROM sales_territory
