WITH cp AS (
  SELECT product_id,
         COALESCE(CASE WHEN trim(product_category_name, ' ') = '' THEN NULL ELSE product_category_name END, 'unknown') AS product_category_name
  FROM products
),
b AS (SELECT DISTINCT i.order_id, p.product_category_name AS category FROM order_items i JOIN cp p ON i.product_id = p.product_id
      WHERE i.order_id IS NOT NULL),
a AS (SELECT category, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.category AS category_1, y.category AS category_2, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.category < y.category GROUP BY 1, 2)
SELECT category_1, category_2, orders, orders * (SELECT count(DISTINCT order_id) FROM b) / (a1.n * a2.n) AS lift
FROM p JOIN a a1 ON a1.category = category_1 JOIN a a2 ON a2.category = category_2
