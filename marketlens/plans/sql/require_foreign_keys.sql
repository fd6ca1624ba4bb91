SELECT 'order_items.order_id' AS column_name, count(*)::BIGINT AS violations FROM order_items i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'order_items.product_id', count(*)::BIGINT FROM order_items i
WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
UNION ALL
SELECT 'order_items.seller_id', count(*)::BIGINT FROM order_items i
WHERE i.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id)
