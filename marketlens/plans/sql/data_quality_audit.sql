WITH pq AS (SELECT quantile_cont(price::DOUBLE, 0.25) AS q1, quantile_cont(price::DOUBLE, 0.75) AS q3 FROM order_items),
fq AS (SELECT quantile_cont(freight_value::DOUBLE, 0.25) AS q1, quantile_cont(freight_value::DOUBLE, 0.75) AS q3 FROM order_items)
SELECT * FROM (
  SELECT 'duplicate_order_id' AS "check", (SELECT count(*) FROM (SELECT order_id FROM shop_orders GROUP BY 1 HAVING count(*) > 1))::BIGINT AS violations
  UNION ALL SELECT 'duplicate_order_item', (SELECT count(*) FROM (SELECT order_id, order_item_id FROM order_items GROUP BY 1, 2 HAVING count(*) > 1))
  UNION ALL SELECT 'duplicate_product_id', (SELECT count(*) FROM (SELECT product_id FROM products GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'duplicate_seller_id', (SELECT count(*) FROM (SELECT seller_id FROM sellers GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'orphan_items_order', (SELECT count(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id))
  UNION ALL SELECT 'orphan_items_product', (SELECT count(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
  UNION ALL SELECT 'orphan_items_seller', (SELECT count(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id))
  UNION ALL SELECT 'invalid_price_items', (SELECT count(*) FROM order_items WHERE price <= 0)
  UNION ALL SELECT 'negative_freight_items', (SELECT count(*) FROM order_items WHERE freight_value < 0)
  UNION ALL SELECT 'invalid_dimension_products', (SELECT count(*) FROM products WHERE product_weight_g <= 0 OR product_length_cm <= 0 OR product_height_cm <= 0 OR product_width_cm <= 0)
  UNION ALL SELECT 'delivered_before_purchase', (SELECT count(*) FROM shop_orders WHERE order_delivered_customer_date < order_purchase_timestamp)
  UNION ALL SELECT 'estimate_before_purchase', (SELECT count(*) FROM shop_orders WHERE order_estimated_delivery_date < order_purchase_timestamp)
  UNION ALL SELECT 'delivered_missing_milestones', (SELECT count(*) FROM shop_orders WHERE order_status = 'delivered'
      AND (order_approved_at IS NULL OR order_delivered_carrier_date IS NULL OR order_delivered_customer_date IS NULL))
  UNION ALL SELECT 'city_untrimmed', (SELECT count(*) FROM sellers WHERE seller_city <> trim(seller_city, ' '))
  UNION ALL SELECT 'price_outlier_items', (SELECT count(*) FROM order_items, pq WHERE price::DOUBLE < q1 - 1.5 * (q3 - q1) OR price::DOUBLE > q3 + 1.5 * (q3 - q1))
  UNION ALL SELECT 'freight_outliers', (SELECT count(*) FROM order_items, fq WHERE freight_value::DOUBLE < q1 - 1.5 * (q3 - q1) OR freight_value::DOUBLE > q3 + 1.5 * (q3 - q1))
) t
