SELECT order_id, customer_id, 'ambiguous' AS order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM shop_orders
WHERE order_status = 'delivered'
  AND (order_approved_at IS NULL OR order_delivered_carrier_date IS NULL OR order_delivered_customer_date IS NULL)
UNION ALL
SELECT * FROM shop_orders WHERE order_status = 'ambiguous'
