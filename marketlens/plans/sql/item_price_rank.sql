SELECT order_item_id, price, rank() OVER (ORDER BY price DESC NULLS FIRST)::BIGINT AS price_rank
FROM order_items
