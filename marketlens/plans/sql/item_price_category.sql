SELECT order_id, price,
       CASE WHEN price >= (SELECT avg(price::DOUBLE) FROM order_items) THEN 'High Price' ELSE 'Low Price' END AS price_category
FROM order_items
