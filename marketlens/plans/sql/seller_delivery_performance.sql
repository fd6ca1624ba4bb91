WITH c AS (
  SELECT * REPLACE (CASE WHEN order_status = 'delivered'
                   AND (order_approved_at IS NULL OR order_delivered_carrier_date IS NULL OR order_delivered_customer_date IS NULL)
              THEN 'ambiguous' ELSE order_status END AS order_status)
  FROM shop_orders
), d AS (SELECT * FROM c WHERE order_status = 'delivered'),
r AS (SELECT row_number() OVER () AS n, order_id,
             COALESCE(order_delivered_customer_date <= order_estimated_delivery_date, false) AS good,
             order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay FROM d),
s AS (SELECT DISTINCT r.n, i.seller_id, r.good, r.delay FROM r JOIN order_items i ON r.order_id = i.order_id
      WHERE i.seller_id IN (SELECT seller_id FROM sellers)),
g AS (SELECT seller_id, count(*) AS completed_orders, count(*) FILTER (good) AS good, avg(delay) AS delay FROM s GROUP BY 1)
SELECT seller_id, completed_orders, round(CAST(100.0 * good / completed_orders AS DECIMAL(28,6)), 2)::DOUBLE AS on_time_rate,
       round(CAST(delay AS DECIMAL(28,6)), 2)::DOUBLE AS avg_delay_days, rank() OVER (ORDER BY good / completed_orders DESC) AS delivery_rank
FROM g
