WITH saved AS (
    SELECT coalesce(max(cursor_ts), TIMESTAMP '1970-01-01') AS cursor_ts
    FROM load_state
    WHERE cursor_name = 'orders_watermark'
), new_orders AS (
    SELECT order_id FROM src_orders WHERE order_ts > (SELECT cursor_ts FROM saved)
)
SELECT * FROM raw_order_items ANTI JOIN new_orders USING (order_id)
UNION ALL
SELECT * FROM src_order_items SEMI JOIN new_orders USING (order_id)
