SELECT round(CAST(avg(freight_value::DOUBLE / price::DOUBLE) AS DECIMAL(28,6)), 2)::DOUBLE AS avg_freight_ratio
FROM order_items WHERE price <> 0
