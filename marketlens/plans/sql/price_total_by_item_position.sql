SELECT order_item_id, round(sum(price), 2)::DOUBLE AS total_price
FROM order_items GROUP BY 1 ORDER BY total_price DESC NULLS FIRST
