WITH q AS (SELECT quantile_cont(freight_value::DOUBLE, 0.25) AS q1, quantile_cont(freight_value::DOUBLE, 0.75) AS q3 FROM order_items)
SELECT count(*)::BIGINT AS total_data,
       count(*) FILTER (WHERE freight_value::DOUBLE < q1 - 1.5 * (q3 - q1) OR freight_value::DOUBLE > q3 + 1.5 * (q3 - q1))::BIGINT AS total_outliers
FROM order_items, q
