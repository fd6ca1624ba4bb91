WITH c AS (
  SELECT * REPLACE (CASE WHEN order_status = 'delivered'
                   AND (order_approved_at IS NULL OR order_delivered_carrier_date IS NULL OR order_delivered_customer_date IS NULL)
              THEN 'ambiguous' ELSE order_status END AS order_status)
  FROM shop_orders
), d AS (SELECT * FROM c WHERE order_status = 'delivered'), cp AS (
  SELECT product_id,
         COALESCE(CASE WHEN trim(product_category_name, ' ') = '' THEN NULL ELSE product_category_name END, 'unknown') AS product_category_name
  FROM products
)
SELECT p.product_category_name, date_trunc('month', c.order_purchase_timestamp)::DATE AS month, round(sum(i.price), 2)::DOUBLE AS revenue
FROM order_items i JOIN cp p ON i.product_id = p.product_id JOIN c ON i.order_id = c.order_id GROUP BY 1, 2
