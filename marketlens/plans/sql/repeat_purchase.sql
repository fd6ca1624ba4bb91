SELECT n::BIGINT AS total_items, count(*)::BIGINT AS total_orders
FROM (SELECT order_id, count(*) AS n FROM order_items GROUP BY 1) t GROUP BY 1 ORDER BY 1
