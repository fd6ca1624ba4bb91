WITH sr AS (SELECT seller_id, sum(price) AS revenue FROM order_items GROUP BY 1),
q AS (SELECT quantile_cont(revenue::DOUBLE, 0.25) AS q1, quantile_cont(revenue::DOUBLE, 0.5) AS median,
             quantile_cont(revenue::DOUBLE, 0.75) AS q3 FROM sr)
SELECT round(CAST(q1 AS DECIMAL(28,6)), 2)::DOUBLE AS q1, round(CAST(median AS DECIMAL(28,6)), 2)::DOUBLE AS median,
       round(CAST(q3 AS DECIMAL(28,6)), 2)::DOUBLE AS q3
FROM q
