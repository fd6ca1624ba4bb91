SELECT i.order_id, i.order_item_id, o.order_status
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE o.order_status = 'canceled'
