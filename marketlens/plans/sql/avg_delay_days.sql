WITH c AS (
  SELECT order_id, customer_id,
         CASE WHEN order_status = 'delivered'
                   AND (order_approved_at IS NULL OR order_delivered_carrier_date IS NULL OR order_delivered_customer_date IS NULL)
              THEN 'ambiguous' ELSE order_status END AS order_status,
         order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date
  FROM shop_orders
), d AS (SELECT * FROM c WHERE order_status = 'delivered')
SELECT round(CAST(avg(date_diff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE)::DOUBLE) AS DECIMAL(28,6)), 2)::DOUBLE AS avg_delay_days
FROM d
