SELECT * FROM shop_orders WHERE order_status = 'delivered'
  AND (order_approved_at IS NULL OR order_delivered_carrier_date IS NULL OR order_delivered_customer_date IS NULL)
