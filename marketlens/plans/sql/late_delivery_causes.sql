WITH c AS (
  SELECT * REPLACE (CASE WHEN order_status = 'delivered'
                   AND (order_approved_at IS NULL OR order_delivered_carrier_date IS NULL OR order_delivered_customer_date IS NULL)
              THEN 'ambiguous' ELSE order_status END AS order_status)
  FROM shop_orders
), d AS (SELECT * FROM c WHERE order_status = 'delivered'),
l AS (SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, order_delivered_carrier_date AS handed,
             (SELECT list(i.shipping_limit_date) FROM order_items i
              WHERE i.order_id = d.order_id AND i.shipping_limit_date IS NOT NULL) AS deadlines
      FROM d WHERE NOT COALESCE(order_delivered_customer_date <= order_estimated_delivery_date, false))
SELECT month, count(*) AS late_orders, count(*) FILTER (handed > list_min(deadlines)) AS seller_late,
       count(*) FILTER (handed <= list_min(deadlines)) AS carrier_late, count(*) FILTER (deadlines IS NULL) AS no_deadline
FROM l GROUP BY 1
