SELECT count(*)::BIGINT AS total_rows, (count(*) - count(order_id))::BIGINT AS missing_order_id,
       (count(*) - count(customer_id))::BIGINT AS missing_customer_id,
       (count(*) - count(order_status))::BIGINT AS missing_order_status,
       (count(*) - count(order_purchase_timestamp))::BIGINT AS missing_purchase_ts,
       (count(*) - count(order_approved_at))::BIGINT AS missing_approved_at,
       (count(*) - count(order_delivered_carrier_date))::BIGINT AS missing_carrier_date,
       (count(*) - count(order_delivered_customer_date))::BIGINT AS missing_customer_date,
       (count(*) - count(order_estimated_delivery_date))::BIGINT AS missing_estimated_date
FROM shop_orders
