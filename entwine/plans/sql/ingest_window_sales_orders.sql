-- Every observation once, in the batch of its (start, end] window.
SELECT sales_order_id, modified_date, revision_number, order_date, due_date, ship_date, status,
       online_order_flag, purchase_order_number, account_number, customer_id, sales_person_id,
       territory_id, bill_to_address_id, ship_to_address_id, ship_method_id, credit_card_id,
       credit_card_approval_code, currency_rate_id, sub_total, tax_amt, freight, comment, rowguid,
       CAST(CASE WHEN modified_date <= TIMESTAMP '2022-01-01' THEN 1
                 WHEN modified_date <= TIMESTAMP '2023-01-01' THEN 2
                 WHEN modified_date <= TIMESTAMP '2024-01-01' THEN 3 ELSE 4 END AS BIGINT) AS batch_id
FROM (SELECT *, row_number() OVER (PARTITION BY sales_order_id, modified_date
                                   ORDER BY revision_number DESC) AS rn
      FROM sales_order_header)
WHERE rn = 1
