SELECT s.seller_state, round(sum(i.price), 2)::DOUBLE AS revenue
FROM order_items i JOIN sellers s ON i.seller_id = s.seller_id GROUP BY 1 ORDER BY revenue DESC NULLS FIRST
