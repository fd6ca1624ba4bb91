SELECT
  (SELECT count(*) FROM (SELECT order_id FROM shop_orders GROUP BY 1 HAVING count(*) > 1))::BIGINT AS duplicate_order_id,
  (SELECT count(*) FROM (SELECT order_id, order_item_id FROM order_items GROUP BY 1, 2 HAVING count(*) > 1))::BIGINT AS duplicate_order_item,
  (SELECT count(*) FROM (SELECT product_id FROM products GROUP BY 1 HAVING count(*) > 1))::BIGINT AS duplicate_product_id,
  (SELECT count(*) FROM (SELECT seller_id FROM sellers GROUP BY 1 HAVING count(*) > 1))::BIGINT AS duplicate_seller_id
