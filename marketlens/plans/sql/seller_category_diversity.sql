WITH cp AS (
  SELECT product_id,
         COALESCE(CASE WHEN trim(product_category_name, ' ') = '' THEN NULL ELSE product_category_name END, 'unknown') AS product_category_name,
         product_weight_g
  FROM products
)
, s AS (SELECT i.seller_id, count(DISTINCT p.product_category_name) AS total_categories
        FROM order_items i JOIN cp p ON i.product_id = p.product_id GROUP BY 1)
SELECT total_categories::BIGINT AS total_categories, count(*)::BIGINT AS total_sellers
FROM s GROUP BY 1 ORDER BY 1 DESC
