WITH s1 AS (SELECT lower(trim(seller_city, ' ')) AS c FROM sellers),
s2 AS (SELECT regexp_replace(c, '[ \t\n\x0B\f\r]+', ' ', 'g') AS c FROM s1),
s3 AS (SELECT regexp_replace(c, '[ \t\n\x0B\f\r]*-[ \t\n\x0B\f\r]*[a-z]{2}\z', '') AS c FROM s2),
s4 AS (SELECT regexp_replace(c, '[ \t\n\x0B\f\r]+[a-z]{2}\z', '') AS c FROM s3),
s5 AS (SELECT regexp_replace(c, '/\z', '') AS c FROM s4)
SELECT c AS seller_city, count(*)::BIGINT AS total_sellers FROM s5 WHERE c IN ('sp', 'sp /') GROUP BY 1
