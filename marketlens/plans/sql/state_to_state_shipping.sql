WITH c AS (
  SELECT * REPLACE (CASE WHEN order_status = 'delivered'
                   AND (order_approved_at IS NULL OR order_delivered_carrier_date IS NULL OR order_delivered_customer_date IS NULL)
              THEN 'ambiguous' ELSE order_status END AS order_status)
  FROM shop_orders
), d AS (SELECT * FROM c WHERE order_status = 'delivered'),
r AS (SELECT row_number() OVER () AS n, order_id, customer_id,
             order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS days FROM d),
p AS (SELECT DISTINCT r.n, s.seller_state, u.customer_state, r.days
      FROM r JOIN order_items i ON r.order_id = i.order_id JOIN sellers s ON i.seller_id = s.seller_id
      JOIN customers u ON r.customer_id = u.customer_id)
SELECT seller_state, customer_state, count(*) AS completed_orders, round(CAST(avg(days) AS DECIMAL(28,6)), 2)::DOUBLE AS avg_delivery_days
FROM p GROUP BY 1, 2
