SELECT product_category_name,
       round(CAST(avg(product_weight_g::DOUBLE) AS DECIMAL(28,6)), 2)::DOUBLE AS avg_weight
FROM products GROUP BY 1 HAVING avg(product_weight_g::DOUBLE) > 1000
ORDER BY avg_weight DESC NULLS FIRST
