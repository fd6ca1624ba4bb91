SELECT * FROM order_items WHERE price <= 0
