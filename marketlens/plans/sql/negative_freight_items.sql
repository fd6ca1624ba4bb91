SELECT * FROM order_items WHERE freight_value < 0
