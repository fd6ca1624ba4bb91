SELECT * FROM products WHERE product_photos_qty IS NULL
