WITH s1 AS (SELECT seller_id, seller_zip_code_prefix, lower(trim(seller_city, ' ')) AS c, seller_state FROM sellers)
SELECT seller_id, seller_zip_code_prefix, c AS seller_city, seller_state FROM s1
