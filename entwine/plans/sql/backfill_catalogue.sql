-- Products 30 days before sale; price history rows and offers by their start dates.
SELECT 'product' AS table_name, product_id AS row_key, sell_start_date - INTERVAL 30 DAY AS modified_date FROM product
UNION ALL
SELECT 'product_list_price_history', product_id, start_date FROM product_list_price_history
UNION ALL
SELECT 'special_offer', special_offer_id, start_date FROM special_offer
