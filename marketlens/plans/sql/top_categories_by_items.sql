WITH cp AS (
  SELECT product_id,
         COALESCE(CASE WHEN trim(product_category_name, ' ') = '' THEN NULL ELSE product_category_name END, 'unknown') AS product_category_name,
         product_weight_g
  FROM products
)
SELECT p.product_category_name, count(*)::BIGINT AS total_items_sold
FROM order_items i JOIN cp p ON i.product_id = p.product_id
GROUP BY 1 ORDER BY total_items_sold DESC, product_category_name ASC LIMIT 10
