WITH sp AS (SELECT o.customer_id, sum(i.price) AS spending
            FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id GROUP BY 1)
, q AS (SELECT quantile_cont(spending::DOUBLE, 0.25) AS q1, quantile_cont(spending::DOUBLE, 0.75) AS q3 FROM sp)
SELECT CASE WHEN spending::DOUBLE < q1 THEN 'low' WHEN spending::DOUBLE < q3 THEN 'medium' ELSE 'High' END AS customer_segment,
       count(*)::BIGINT AS total_customers
FROM sp, q GROUP BY 1
