SELECT count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE product_id IS NULL OR trim(product_id, ' ') = '')::BIGINT AS missing_product_id,
       count(*) FILTER (WHERE product_category_name IS NULL OR trim(product_category_name, ' ') = '')::BIGINT AS missing_category,
       count(*) FILTER (WHERE product_name_lenght IS NULL)::BIGINT AS missing_name_length
FROM products
