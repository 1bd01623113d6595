-- One observation per order and change time; the highest revision wins.
SELECT sales_order_id, modified_date, revision_number, order_date, due_date, ship_date, status,
       online_order_flag, purchase_order_number, account_number, customer_id, sales_person_id,
       territory_id, bill_to_address_id, ship_to_address_id, ship_method_id, credit_card_id,
       credit_card_approval_code, currency_rate_id, sub_total, tax_amt, freight, comment, rowguid
FROM (SELECT *, row_number() OVER (PARTITION BY sales_order_id, modified_date
                                   ORDER BY revision_number DESC) AS rn
      FROM sales_order_header)
WHERE rn = 1
