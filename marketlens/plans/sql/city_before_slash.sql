WITH s1 AS (SELECT seller_id, seller_zip_code_prefix, lower(trim(seller_city, ' ')) AS c, seller_state FROM sellers),
s2 AS (SELECT seller_id, seller_zip_code_prefix, regexp_replace(c, '[ \t\n\x0B\f\r]+', ' ', 'g') AS c, seller_state FROM s1),
s3 AS (SELECT seller_id, seller_zip_code_prefix, regexp_replace(c, '[ \t\n\x0B\f\r]*-[ \t\n\x0B\f\r]*[a-z]{2}\z', '') AS c, seller_state FROM s2),
s4 AS (SELECT seller_id, seller_zip_code_prefix, regexp_replace(c, '[ \t\n\x0B\f\r]+[a-z]{2}\z', '') AS c, seller_state FROM s3),
s5 AS (SELECT seller_id, seller_zip_code_prefix, regexp_replace(c, '/\z', '') AS c, seller_state FROM s4),
s6 AS (SELECT seller_id, seller_zip_code_prefix,
              CASE WHEN c = 'rio de janeiro rio de janeiro' THEN 'rio de janeiro' ELSE c END AS c, seller_state FROM s5),
s7 AS (SELECT seller_id, seller_zip_code_prefix,
              CASE WHEN c IN ('santa barbara d oeste', 'santa barbara d´oeste') THEN 'santa barbara d''oeste' ELSE c END AS c,
              seller_state FROM s6),
s8 AS (SELECT seller_id, seller_zip_code_prefix,
              CASE WHEN c IN ('sp', 'sp /', '04482255') THEN NULL ELSE c END AS c, seller_state FROM s7),
s9 AS (SELECT seller_id, seller_zip_code_prefix,
              CASE WHEN c LIKE '%/%' THEN trim(split_part(c, '/', 1), ' ') ELSE c END AS c, seller_state FROM s8)
SELECT seller_id, seller_zip_code_prefix, c AS seller_city, seller_state FROM s9
