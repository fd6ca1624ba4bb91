SELECT seller_id, count(*)::BIGINT AS total_produk FROM order_items GROUP BY 1 HAVING count(*) > 100
