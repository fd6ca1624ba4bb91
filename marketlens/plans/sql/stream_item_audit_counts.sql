SELECT * FROM (
  SELECT 'total_rows' AS "check", count(*)::BIGINT AS violations FROM order_items
  UNION ALL SELECT 'invalid_price', count(*) FILTER (WHERE price <= 0) FROM order_items
  UNION ALL SELECT 'negative_freight', count(*) FILTER (WHERE freight_value < 0) FROM order_items
  UNION ALL SELECT 'missing_order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_items
  UNION ALL SELECT 'missing_product_id', count(*) FILTER (WHERE product_id IS NULL) FROM order_items
  UNION ALL SELECT 'missing_seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM order_items
  UNION ALL SELECT 'missing_price', count(*) FILTER (WHERE price IS NULL) FROM order_items
) t
