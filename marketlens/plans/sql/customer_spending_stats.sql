WITH sp AS (SELECT o.customer_id, sum(i.price) AS spending
            FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id GROUP BY 1)
SELECT count(*)::BIGINT AS total_customer,
       round(CAST(avg(spending::DOUBLE) AS DECIMAL(28,6)), 2)::DOUBLE AS mean,
       round(CAST(quantile_cont(spending::DOUBLE, 0.5) AS DECIMAL(28,6)), 2)::DOUBLE AS median,
       round(CAST(stddev_samp(spending::DOUBLE) AS DECIMAL(28,6)), 2)::DOUBLE AS stddev,
       min(spending)::DOUBLE AS min_spending, max(spending)::DOUBLE AS max_spending
FROM sp
