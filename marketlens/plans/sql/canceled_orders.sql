SELECT * FROM shop_orders WHERE order_status = 'canceled'
