WITH s AS (SELECT seller_id, count(DISTINCT order_id) AS n FROM order_items GROUP BY 1)
SELECT round(CAST(avg(n::DOUBLE) AS DECIMAL(28,6)), 2)::DOUBLE AS avg_orders,
       quantile_cont(n::DOUBLE, 0.5) AS median_orders, max(n)::BIGINT AS max_orders
FROM s
