-- Row identifiers held by two or more order line rows.
SELECT rowguid, count(*) AS rows FROM sales_order_detail
WHERE rowguid IS NOT NULL GROUP BY rowguid HAVING count(*) > 1
