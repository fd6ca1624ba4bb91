SELECT i.order_id, p.product_category_name, i.price
FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id
