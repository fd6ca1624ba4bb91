SELECT * FROM order_items WHERE price > (SELECT avg(price::DOUBLE) FROM order_items)
