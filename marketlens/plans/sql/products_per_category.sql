SELECT product_category_name, count(*)::BIGINT AS total_products FROM products GROUP BY 1
