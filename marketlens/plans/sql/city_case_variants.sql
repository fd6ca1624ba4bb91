WITH d AS (SELECT DISTINCT lower(trim(seller_city, ' ')) AS normalized_city, seller_city
           FROM sellers WHERE seller_city IS NOT NULL)
SELECT normalized_city, count(*)::BIGINT AS variation_count,
       array_to_string(list_sort(list(seller_city)), ' | ') AS variations
FROM d GROUP BY 1 HAVING count(*) > 1 ORDER BY variation_count DESC
