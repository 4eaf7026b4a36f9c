WITH times AS (
    SELECT 'customers' AS entity, true AS in_source, date_trunc('second', created_at) AS time FROM src_customers
    UNION ALL SELECT 'customers', false, date_trunc('second', created_at) FROM raw_customers
    UNION ALL SELECT 'orders', true, date_trunc('second', order_ts) FROM src_orders
    UNION ALL SELECT 'orders', false, date_trunc('second', order_ts) FROM raw_orders
), newest AS (
    SELECT entity, max(horizon) AS source_until, max(time) FILTER (NOT in_source AND time <= horizon) AS loaded_until
    FROM (VALUES ('customers'), ('orders')) AS entities (entity)
    LEFT JOIN (SELECT *, max(time) FILTER (in_source) OVER (PARTITION BY entity) AS horizon FROM times) USING (entity)
    GROUP BY entity
)
SELECT
    newest.*,
    count(*) FILTER (in_source AND (loaded_until IS NULL OR time > loaded_until)) AS waiting_rows,
    CASE
        WHEN waiting_rows = 0 THEN 'current'
        WHEN source_until <= loaded_until + INTERVAL 36 HOUR THEN 'behind'
        ELSE 'stale'
    END AS status
FROM newest LEFT JOIN times USING (entity)
GROUP BY entity, source_until, loaded_until
