SELECT product_id, product_category_name,
       product_length_cm::BIGINT * product_height_cm::BIGINT * product_width_cm::BIGINT AS volume
FROM products WHERE product_category_name = 'moveis_decoracao'
UNION
SELECT product_id, product_category_name,
       product_length_cm::BIGINT * product_height_cm::BIGINT * product_width_cm::BIGINT AS volume
FROM products WHERE product_category_name = 'cama_mesa_banho'
