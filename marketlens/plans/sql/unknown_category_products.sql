SELECT product_id, 'unknown' AS product_category_name, product_name_lenght, product_description_lenght,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM products
WHERE product_category_name IS NULL OR trim(product_category_name, ' ') = '' OR product_category_name = 'unknown'
