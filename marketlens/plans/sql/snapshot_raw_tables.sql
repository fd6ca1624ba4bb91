SELECT 'shop_orders_raw' AS table_name, count(*)::BIGINT AS row_count FROM shop_orders
UNION ALL SELECT 'order_items_raw', count(*) FROM order_items
UNION ALL SELECT 'products_raw', count(*) FROM products
UNION ALL SELECT 'sellers_raw', count(*) FROM sellers
