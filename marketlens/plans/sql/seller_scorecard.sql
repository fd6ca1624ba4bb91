WITH sr AS (SELECT seller_id, sum(price) AS revenue FROM order_items GROUP BY 1),
q AS (SELECT quantile_cont(revenue::DOUBLE, 0.25) AS q1, quantile_cont(revenue::DOUBLE, 0.5) AS median,
             quantile_cont(revenue::DOUBLE, 0.75) AS q3 FROM sr)
, cp AS (SELECT product_id,
                COALESCE(CASE WHEN trim(product_category_name, ' ') = '' THEN NULL ELSE product_category_name END, 'unknown') AS cat
         FROM products),
agg AS (SELECT seller_id, sum(price) AS revenue, count(*) AS items, count(DISTINCT order_id) AS orders
        FROM order_items GROUP BY 1),
cats AS (SELECT i.seller_id, count(DISTINCT p.cat) AS n FROM order_items i JOIN cp p ON i.product_id = p.product_id GROUP BY 1)
SELECT a.seller_id, round(a.revenue, 2)::DOUBLE AS revenue, a.items::BIGINT AS items, a.orders::BIGINT AS orders,
       COALESCE(c.n, 0)::BIGINT AS categories,
       CASE WHEN a.revenue::DOUBLE < q.q1 THEN 'Small Seller' WHEN a.revenue::DOUBLE < q.q3 THEN 'Medium Seller' ELSE 'Large Seller' END AS seller_segment
FROM agg a CROSS JOIN q LEFT JOIN cats c ON a.seller_id IS NOT DISTINCT FROM c.seller_id
