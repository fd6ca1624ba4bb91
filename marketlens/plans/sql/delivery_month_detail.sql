WITH c AS (
  SELECT order_id, customer_id,
         CASE WHEN order_status = 'delivered'
                   AND (order_approved_at IS NULL OR order_delivered_carrier_date IS NULL OR order_delivered_customer_date IS NULL)
              THEN 'ambiguous' ELSE order_status END AS order_status,
         order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date
  FROM shop_orders
), d AS (SELECT * FROM c WHERE order_status = 'delivered')
SELECT order_id, order_purchase_timestamp, order_estimated_delivery_date, order_delivered_customer_date,
       CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 'On Time' ELSE 'Late' END AS delivery_status
FROM d WHERE order_purchase_timestamp >= TIMESTAMP '2016-09-01' AND order_purchase_timestamp < TIMESTAMP '2016-10-01'
