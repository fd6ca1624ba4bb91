SELECT order_status, count(*)::BIGINT AS total_orders FROM shop_orders
WHERE order_approved_at IS NULL OR order_delivered_carrier_date IS NULL OR order_delivered_customer_date IS NULL
GROUP BY 1 ORDER BY total_orders DESC
