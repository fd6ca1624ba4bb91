SELECT * FROM products WHERE product_category_name = ''
