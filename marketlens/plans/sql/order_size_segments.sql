SELECT CASE WHEN n = 1 THEN 'Single Item' WHEN n <= 3 THEN 'Small Order'
            WHEN n <= 5 THEN 'Medium Order' ELSE 'Large Order' END AS segment,
       count(*)::BIGINT AS total_orders
FROM (SELECT order_id, count(*) AS n FROM order_items GROUP BY 1) t GROUP BY 1
