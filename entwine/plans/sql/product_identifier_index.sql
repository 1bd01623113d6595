-- Distinct (number, id) pairs with how many ids share the number and numbers share the id.
WITH p AS (SELECT DISTINCT product_number, product_id FROM product WHERE product_number IS NOT NULL)
SELECT product_number, product_id,
       count(*) OVER (PARTITION BY product_number) AS ids_per_number,
       count(*) OVER (PARTITION BY product_id) AS numbers_per_id,
       count(*) OVER (PARTITION BY product_number) = 1 AND count(*) OVER (PARTITION BY product_id) = 1 AS one_to_one
FROM p
