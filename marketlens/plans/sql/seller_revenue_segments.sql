WITH sr AS (SELECT seller_id, sum(price) AS revenue FROM order_items GROUP BY 1),
q AS (SELECT quantile_cont(revenue::DOUBLE, 0.25) AS q1, quantile_cont(revenue::DOUBLE, 0.5) AS median,
             quantile_cont(revenue::DOUBLE, 0.75) AS q3 FROM sr)
SELECT CASE WHEN revenue::DOUBLE < q1 THEN 'Small Seller' WHEN revenue::DOUBLE < q3 THEN 'Medium Seller' ELSE 'Large Seller' END AS seller_segment,
       count(*)::BIGINT AS total_sellers
FROM sr, q GROUP BY 1 ORDER BY total_sellers DESC
