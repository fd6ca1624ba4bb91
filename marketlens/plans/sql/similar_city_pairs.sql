WITH n AS (SELECT DISTINCT seller_state AS st, seller_city AS city FROM sellers
           WHERE seller_state IS NOT NULL AND seller_city IS NOT NULL),
sp AS (SELECT DISTINCT city FROM n),
tg AS (SELECT city,
              list_distinct(flatten(list_transform(regexp_extract_all(lower(city), '[\p{L}\p{Nd}]+'),
                lambda w: list_transform(range(1, length('  ' || w || ' ') - 1), lambda i: substring('  ' || w || ' ', i, 3))))) AS g
       FROM sp),
pairs AS (SELECT DISTINCT a.city AS c1, b.city AS c2 FROM n a JOIN n b ON a.st = b.st AND a.city < b.city),
s AS (SELECT c1, c2, len(list_intersect(ta.g, tb.g)) AS sh, len(ta.g) AS na, len(tb.g) AS nb
      FROM pairs JOIN tg ta ON ta.city = c1 JOIN tg tb ON tb.city = c2)
SELECT c1 AS city_1, c2 AS city_2,
       round(CAST(CAST(CAST(sh AS DOUBLE) / (na + nb - sh) AS FLOAT) AS DECIMAL(28,6)), 2)::DOUBLE AS sim_score
FROM s WHERE na + nb - sh > 0 AND CAST(CAST(sh AS DOUBLE) / (na + nb - sh) AS FLOAT)::DOUBLE > 0.4
