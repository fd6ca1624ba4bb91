WITH r AS (
  SELECT s.seller_state, i.seller_id, sum(i.price) AS total_revenue
  FROM order_items i JOIN sellers s ON i.seller_id = s.seller_id GROUP BY 1, 2
), k AS (
  SELECT *, dense_rank() OVER (PARTITION BY seller_state ORDER BY total_revenue DESC NULLS FIRST) AS ranking FROM r
)
SELECT seller_state, seller_id, total_revenue::DOUBLE AS total_revenue, ranking::BIGINT AS ranking
FROM k WHERE ranking = 1
