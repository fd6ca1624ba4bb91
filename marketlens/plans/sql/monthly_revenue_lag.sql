WITH m AS (
  SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, sum(i.price) AS revenue
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id GROUP BY 1
)
SELECT month, revenue::DOUBLE AS revenue,
       lag(revenue::DOUBLE) OVER (ORDER BY month ASC NULLS LAST) AS previous_month
FROM m
