WITH c AS (
  SELECT order_id, customer_id,
         CASE WHEN order_status = 'delivered'
                   AND (order_approved_at IS NULL OR order_delivered_carrier_date IS NULL OR order_delivered_customer_date IS NULL)
              THEN 'ambiguous' ELSE order_status END AS order_status,
         order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date
  FROM shop_orders
), d AS (SELECT * FROM c WHERE order_status = 'delivered')
SELECT date_trunc('month', c.order_purchase_timestamp)::DATE AS month, round(sum(i.price), 2)::DOUBLE AS revenue
FROM c JOIN order_items i ON c.order_id = i.order_id GROUP BY 1 ORDER BY month ASC NULLS LAST
