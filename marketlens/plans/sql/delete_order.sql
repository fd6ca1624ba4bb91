WITH ins AS (
  SELECT * FROM shop_orders
  UNION ALL
  SELECT '1', '1', 'canceled', TIMESTAMP '2018-06-12 20:07:44', TIMESTAMP '2018-06-12 20:44:26',
         TIMESTAMP '2018-06-13 13:09:00', TIMESTAMP '2018-06-19 12:44:08', TIMESTAMP '2018-07-17 00:00:00'
), upd AS (
  SELECT order_id, customer_id, CASE WHEN order_id = '1' THEN 'delivered' ELSE order_status END AS order_status,
         order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date
  FROM ins
)
SELECT * FROM upd WHERE order_id IS NULL OR order_id <> '1'
