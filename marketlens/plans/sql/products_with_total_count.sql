SELECT product_category_name, (SELECT count(*) FROM products) AS total_category FROM products
