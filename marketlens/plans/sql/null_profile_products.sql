SELECT count(*)::BIGINT AS total_rows, (count(*) - count(product_id))::BIGINT AS missing_product_id,
       (count(*) - count(product_category_name))::BIGINT AS missing_category,
       (count(*) - count(product_name_lenght))::BIGINT AS missing_name_length,
       (count(*) - count(product_description_lenght))::BIGINT AS missing_desc_length,
       (count(*) - count(product_photos_qty))::BIGINT AS missing_photos_qty,
       (count(*) - count(product_weight_g))::BIGINT AS missing_weight,
       (count(*) - count(product_length_cm))::BIGINT AS missing_length,
       (count(*) - count(product_height_cm))::BIGINT AS missing_height,
       (count(*) - count(product_width_cm))::BIGINT AS missing_width
FROM products
