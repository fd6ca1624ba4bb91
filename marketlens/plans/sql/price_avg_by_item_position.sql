SELECT order_item_id, round(CAST(avg(price::DOUBLE) AS DECIMAL(28,6)), 2)::DOUBLE AS avg_price
FROM order_items GROUP BY 1
