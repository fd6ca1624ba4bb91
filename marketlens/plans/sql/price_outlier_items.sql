WITH q AS (SELECT quantile_cont(price::DOUBLE, 0.25) AS q1, quantile_cont(price::DOUBLE, 0.75) AS q3 FROM order_items)
SELECT i.* FROM order_items i, q
WHERE i.price::DOUBLE < q1 - 1.5 * (q3 - q1) OR i.price::DOUBLE > q3 + 1.5 * (q3 - q1)
