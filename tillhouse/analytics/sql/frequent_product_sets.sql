WITH RECURSIVE items AS (
    SELECT DISTINCT order_id, product_id FROM src_order_items JOIN src_orders USING (order_id) WHERE status = 'paid'
), total AS (
    SELECT count(DISTINCT order_id) AS baskets, greatest(5, baskets / 1000) AS needed FROM items
), held (order_id, ids) AS (
    SELECT DISTINCT order_id, []::BIGINT[] FROM items
    UNION ALL
    SELECT order_id, list_append(ids, product_id)
    FROM held JOIN items USING (order_id)
    WHERE len(ids) = 0 OR product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= (SELECT needed FROM total)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS set_size, count(*) AS total_orders,
       count(*) / (SELECT baskets FROM total) AS support
FROM held
WHERE len(ids) > 1
GROUP BY ids
