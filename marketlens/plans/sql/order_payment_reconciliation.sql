WITH r AS (
  SELECT order_id, 1 AS item, 0 AS payment, COALESCE(price, 0) + COALESCE(freight_value, 0) AS charged, 0 AS paid FROM order_items
  UNION ALL SELECT order_id, 0, 1, 0, COALESCE(payment_value, 0) FROM order_payments
)
SELECT order_id, sum(item)::BIGINT AS item_rows, sum(payment)::BIGINT AS payment_rows, sum(charged)::DOUBLE AS charged,
       sum(paid)::DOUBLE AS paid, (sum(paid) - sum(charged))::DOUBLE AS difference
FROM r WHERE order_id IS NOT NULL GROUP BY 1
