WITH saved AS (
    SELECT coalesce(max(cursor_ts), TIMESTAMP '1970-01-01') AS cursor_ts
    FROM load_state
    WHERE cursor_name = 'orders_watermark'
), compared AS (
    SELECT order_id, s.order_ts, s.status AS source_status, count(r.order_id) AS raw_rows,
           count(*) FILTER (r.customer_id = s.customer_id AND r.status = s.status
                            AND date_trunc('second', r.order_ts) = date_trunc('second', s.order_ts)) AS equal_rows
    FROM src_orders AS s
    FULL JOIN raw_orders AS r USING (order_id)
    WHERE order_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT order_id,
       CASE WHEN raw_rows = 0 AND order_ts > cursor_ts THEN 'pending'
            WHEN raw_rows = 0 THEN 'missed'
            WHEN source_status IS NULL THEN 'deleted'
            WHEN equal_rows = 0 THEN 'outdated'
            WHEN raw_rows > 1 THEN 'repeated' END AS issue,
       raw_rows, order_ts::DATE AS source_date, source_status
FROM (SELECT *, (SELECT cursor_ts FROM saved) AS cursor_ts FROM compared)
WHERE issue IS NOT NULL
