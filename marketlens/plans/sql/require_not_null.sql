SELECT 'shop_orders.order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS violations FROM shop_orders
