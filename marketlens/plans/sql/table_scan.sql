SELECT * FROM shop_orders
