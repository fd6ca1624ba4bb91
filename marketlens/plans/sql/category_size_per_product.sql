SELECT product_category_name, count(*) OVER (PARTITION BY product_category_name)::BIGINT AS category_size
FROM products
