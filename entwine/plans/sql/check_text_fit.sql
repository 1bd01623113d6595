-- Text longer than its declared length, with the value's length in characters.
WITH cells AS (
  SELECT 'sales_order_header' AS table_name, sales_order_id AS row_key,
         unnest([{'c': 'purchase_order_number', 'v': purchase_order_number, 'n': 25},
                 {'c': 'account_number', 'v': account_number, 'n': 15},
                 {'c': 'credit_card_approval_code', 'v': credit_card_approval_code, 'n': 15},
                 {'c': 'comment', 'v': comment, 'n': 128}]) AS cell
  FROM sales_order_header
  UNION ALL
  SELECT 'person', business_entity_id,
         unnest([{'c': 'title', 'v': title, 'n': 8}, {'c': 'first_name', 'v': first_name, 'n': 50},
                 {'c': 'middle_name', 'v': middle_name, 'n': 50}, {'c': 'last_name', 'v': last_name, 'n': 50},
                 {'c': 'suffix', 'v': suffix, 'n': 10}])
  FROM person
  UNION ALL
  SELECT 'address', address_id,
         unnest([{'c': 'address_line_1', 'v': address_line_1, 'n': 60},
                 {'c': 'address_line_2', 'v': address_line_2, 'n': 60},
                 {'c': 'city', 'v': city, 'n': 30}, {'c': 'postal_code', 'v': postal_code, 'n': 15},
                 {'c': 'spatial_location', 'v': spatial_location, 'n': 44}])
  FROM address)
SELECT table_name, row_key, cell.c AS column_name, CAST(length(cell.v) AS INTEGER) AS length
FROM cells WHERE length(cell.v) > cell.n
