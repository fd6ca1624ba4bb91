SELECT avg(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date)::DOUBLE) / 1e6 AS avg_delay
FROM shop_orders
