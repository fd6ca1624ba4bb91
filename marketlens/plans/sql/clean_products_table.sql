WITH m AS (
  SELECT round_even(quantile_cont(product_weight_g::DOUBLE, 0.5), 0)::INT AS w,
         round_even(quantile_cont(product_length_cm::DOUBLE, 0.5), 0)::INT AS l,
         round_even(quantile_cont(product_height_cm::DOUBLE, 0.5), 0)::INT AS h,
         round_even(quantile_cont(product_width_cm::DOUBLE, 0.5), 0)::INT AS wd
  FROM products
), p AS (
  SELECT *, (product_weight_g IS NULL OR product_length_cm IS NULL OR product_height_cm IS NULL
             OR product_width_cm IS NULL) AS miss
  FROM products
)
SELECT product_id,
       COALESCE(CASE WHEN trim(product_category_name, ' ') = '' THEN NULL ELSE product_category_name END, 'unknown')
         AS product_category_name,
       product_name_lenght, product_description_lenght, product_photos_qty,
       CASE WHEN miss THEN m.w ELSE product_weight_g END AS product_weight_g,
       CASE WHEN miss THEN m.l ELSE product_length_cm END AS product_length_cm,
       CASE WHEN miss THEN m.h ELSE product_height_cm END AS product_height_cm,
       CASE WHEN miss THEN m.wd ELSE product_width_cm END AS product_width_cm
FROM p CROSS JOIN m
