-- Order header rows breaking a value rule; a missing ship date passes.
SELECT sales_order_id, revision_number, modified_date, rule FROM (
  SELECT sales_order_id, revision_number, modified_date, unnest([
    CASE WHEN NOT coalesce(status BETWEEN 0 AND 8, TRUE) THEN 'status' END,
    CASE WHEN NOT coalesce(due_date >= order_date, TRUE) THEN 'due_date' END,
    CASE WHEN NOT coalesce(ship_date >= order_date, TRUE) THEN 'ship_date' END,
    CASE WHEN NOT coalesce(sub_total >= 0, TRUE) THEN 'sub_total' END,
    CASE WHEN NOT coalesce(tax_amt >= 0, TRUE) THEN 'tax_amt' END,
    CASE WHEN NOT coalesce(freight >= 0, TRUE) THEN 'freight' END]) AS rule
  FROM sales_order_header)
WHERE rule IS NOT NULL
