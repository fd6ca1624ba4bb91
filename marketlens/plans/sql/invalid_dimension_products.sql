SELECT * FROM products WHERE product_weight_g <= 0 OR product_length_cm <= 0
  OR product_height_cm <= 0 OR product_width_cm <= 0
