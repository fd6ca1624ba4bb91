SELECT round(CAST(avg(v::DOUBLE) AS DECIMAL(28,6)), 2)::DOUBLE AS avg_order_value
FROM (SELECT order_id, sum(price) AS v FROM order_items GROUP BY 1) t
