WITH c AS (
  SELECT order_id, customer_id,
         CASE WHEN order_status = 'delivered'
                   AND (order_approved_at IS NULL OR order_delivered_carrier_date IS NULL OR order_delivered_customer_date IS NULL)
              THEN 'ambiguous' ELSE order_status END AS order_status,
         order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date
  FROM shop_orders
), d AS (SELECT * FROM c WHERE order_status = 'delivered')
, r AS (SELECT date_trunc('month', c.order_purchase_timestamp)::DATE AS month, sum(i.price) AS revenue
        FROM c JOIN order_items i ON c.order_id = i.order_id GROUP BY 1),
t AS (SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, count(*) AS completed,
             count(*) FILTER (WHERE order_delivered_customer_date <= order_estimated_delivery_date) AS on_time
      FROM d GROUP BY 1),
m AS (SELECT month FROM r UNION SELECT month FROM t)
SELECT m.month, round(r.revenue, 2)::DOUBLE AS revenue, COALESCE(t.completed, 0)::BIGINT AS completed_orders,
       round(CAST(100.0 * t.on_time / t.completed AS DECIMAL(28,6)), 2)::DOUBLE AS on_time_rate
FROM m LEFT JOIN r ON m.month IS NOT DISTINCT FROM r.month LEFT JOIN t ON m.month IS NOT DISTINCT FROM t.month
ORDER BY m.month ASC NULLS LAST
