SELECT product_id,
       CASE WHEN trim(product_category_name, ' ') = '' THEN NULL ELSE product_category_name END AS product_category_name,
       product_name_lenght, product_description_lenght, product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM products
