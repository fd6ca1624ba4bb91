WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', order_purchase_timestamp)::DATE AS month FROM shop_orders
           WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS everyone FROM f GROUP BY 1)
SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_since, count(*) AS active_customers,
       round(CAST(100.0 * count(*) / any_value(everyone) AS DECIMAL(28,6)), 2)::DOUBLE AS retention_rate
FROM m JOIN f USING (customer_id) JOIN s USING (cohort_month) GROUP BY 1, 2
