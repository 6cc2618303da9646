SELECT * EXCLUDE (loaded_at), source_row IN (SELECT row_id FROM product_outcomes) AS is_chosen
FROM raw_products
WHERE productid <> ''
QUALIFY count(*) OVER (PARTITION BY productid) > 1
