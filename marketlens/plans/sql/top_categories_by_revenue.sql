SELECT p.product_category_name, sum(i.price)::DOUBLE AS revenue
FROM order_items i JOIN products p ON i.product_id = p.product_id
GROUP BY 1 ORDER BY revenue DESC NULLS LAST, product_category_name ASC NULLS LAST LIMIT 10
