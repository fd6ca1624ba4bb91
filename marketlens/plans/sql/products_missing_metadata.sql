SELECT count(*)::BIGINT AS total_products FROM products
WHERE product_category_name = '' AND product_name_lenght IS NULL
  AND product_description_lenght IS NULL AND product_photos_qty IS NULL
