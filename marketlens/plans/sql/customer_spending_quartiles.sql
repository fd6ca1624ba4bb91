WITH sp AS (SELECT o.customer_id, sum(i.price) AS spending
            FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id GROUP BY 1)
SELECT quantile_cont(spending::DOUBLE, 0.25) AS q1, quantile_cont(spending::DOUBLE, 0.5) AS median,
       quantile_cont(spending::DOUBLE, 0.75) AS q3
FROM sp
