SELECT * FROM shop_orders WHERE order_estimated_delivery_date < order_purchase_timestamp
