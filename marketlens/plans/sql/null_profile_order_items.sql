SELECT count(*)::BIGINT AS total_rows, (count(*) - count(order_id))::BIGINT AS missing_order_id,
       (count(*) - count(order_item_id))::BIGINT AS missing_order_item_id,
       (count(*) - count(product_id))::BIGINT AS missing_product_id,
       (count(*) - count(seller_id))::BIGINT AS missing_seller_id,
       (count(*) - count(shipping_limit_date))::BIGINT AS missing_shipping_limit_date,
       (count(*) - count(price))::BIGINT AS missing_price,
       (count(*) - count(freight_value))::BIGINT AS missing_freight
FROM order_items
