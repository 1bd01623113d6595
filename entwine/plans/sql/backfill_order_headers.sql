-- Each header row dated by its own order date.
SELECT sales_order_id, revision_number, order_date AS modified_date FROM sales_order_header
