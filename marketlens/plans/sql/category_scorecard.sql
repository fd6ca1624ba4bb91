WITH m AS (
  SELECT round_even(quantile_cont(product_weight_g::DOUBLE, 0.5), 0)::INT AS w FROM products
), cp AS (
  SELECT product_id,
         COALESCE(CASE WHEN trim(product_category_name, ' ') = '' THEN NULL ELSE product_category_name END, 'unknown') AS product_category_name,
         CASE WHEN product_weight_g IS NULL OR product_length_cm IS NULL OR product_height_cm IS NULL
                   OR product_width_cm IS NULL THEN m.w ELSE product_weight_g END AS product_weight_g
  FROM products CROSS JOIN m
), ip AS (SELECT p.product_category_name, count(i.product_id) AS n, sum(i.price) AS rev
         FROM cp p LEFT JOIN order_items i ON p.product_id = i.product_id GROUP BY 1),
pc AS (SELECT product_category_name, count(*) AS products, avg(product_weight_g::DOUBLE) AS w FROM cp GROUP BY 1)
SELECT pc.product_category_name, pc.products::BIGINT AS products,
       round(CAST(pc.w AS DECIMAL(28,6)), 2)::DOUBLE AS avg_weight_g,
       ip.n::BIGINT AS items_sold, round(ip.rev, 2)::DOUBLE AS revenue
FROM pc JOIN ip ON pc.product_category_name = ip.product_category_name
