SELECT order_status, count(*)::BIGINT AS total_orders FROM shop_orders GROUP BY 1 ORDER BY total_orders DESC
