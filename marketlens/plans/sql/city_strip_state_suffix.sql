WITH s1 AS (SELECT seller_id, seller_zip_code_prefix, lower(trim(seller_city, ' ')) AS c, seller_state FROM sellers),
s2 AS (SELECT seller_id, seller_zip_code_prefix, regexp_replace(c, '[ \t\n\x0B\f\r]+', ' ', 'g') AS c, seller_state FROM s1),
s3 AS (SELECT seller_id, seller_zip_code_prefix, regexp_replace(c, '[ \t\n\x0B\f\r]*-[ \t\n\x0B\f\r]*[a-z]{2}\z', '') AS c, seller_state FROM s2),
s4 AS (SELECT seller_id, seller_zip_code_prefix, regexp_replace(c, '[ \t\n\x0B\f\r]+[a-z]{2}\z', '') AS c, seller_state FROM s3)
SELECT seller_id, seller_zip_code_prefix, c AS seller_city, seller_state FROM s4
