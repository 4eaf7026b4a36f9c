WITH last_good AS (
    SELECT CASE
        WHEN (SELECT 100 * count(*) FILTER (email IS NULL OR email = '') <= count(*) FROM raw_customers) THEN 'raw'
        WHEN (SELECT 100 * count(*) FILTER (email IS NULL OR email = '') <= count(*) FROM src_customers) THEN 'src'
           END AS tables
)
SELECT trim(category, ' ') AS category, sum(qty)::BIGINT AS total_qty_sold,
       sum(qty * item_price::DECIMAL(38, 2)) AS total_revenue, 'src' AS built_from
FROM src_order_items JOIN src_orders USING (order_id) JOIN src_products USING (product_id)
WHERE status = 'paid' AND (SELECT tables FROM last_good) = 'src'
GROUP BY 1
UNION ALL
SELECT trim(category, ' ') AS category, sum(qty)::BIGINT AS total_qty_sold,
       sum(qty * item_price::DECIMAL(38, 2)) AS total_revenue, 'raw' AS built_from
FROM raw_order_items JOIN raw_orders USING (order_id) JOIN raw_products USING (product_id)
WHERE status = 'paid' AND (SELECT tables FROM last_good) = 'raw'
GROUP BY 1
