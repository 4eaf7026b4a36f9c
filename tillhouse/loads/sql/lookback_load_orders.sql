WITH saved AS (
    SELECT coalesce(max(cursor_ts), TIMESTAMP '1970-01-01') AS cursor_ts
    FROM load_state
    WHERE cursor_name = 'orders_watermark'
), loaded_orders AS (
    SELECT * FROM raw_orders WHERE order_ts IS NULL OR order_ts < (SELECT cursor_ts::DATE - 7 FROM saved)
    UNION ALL
    SELECT * REPLACE (date_trunc('second', order_ts) AS order_ts)
    FROM src_orders
    WHERE order_ts >= (SELECT cursor_ts::DATE - 7 FROM saved)
)
SELECT *, greatest((SELECT cursor_ts FROM saved), (SELECT max(order_ts) FROM src_orders)) AS cursor_after
FROM loaded_orders
