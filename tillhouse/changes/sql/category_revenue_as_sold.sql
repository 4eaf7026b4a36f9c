WITH earlier AS (
    SELECT product_id, trim(category, ' ') AS category
    FROM raw_products
    QUALIFY count(*) OVER (PARTITION BY product_id) = 1
), later AS (
    SELECT product_id, trim(category, ' ') AS category FROM src_products
)
SELECT
    CASE
        WHEN later.product_id IS NULL OR (earlier.product_id IS NOT NULL AND order_ts < '2024-07-01')
        THEN earlier.category
        ELSE later.category
    END AS category_then,
    later.category AS category_now,
    sum(qty)::BIGINT AS total_qty_sold,
    sum(qty * item_price::DECIMAL(38, 2)) AS total_revenue
FROM src_order_items AS line
JOIN src_orders USING (order_id)
LEFT JOIN earlier ON earlier.product_id = line.product_id
LEFT JOIN later ON later.product_id = line.product_id
WHERE status = 'paid' AND coalesce(earlier.product_id, later.product_id) IS NOT NULL
GROUP BY ALL
