WITH saved AS (
    SELECT coalesce(max(cursor_ts), TIMESTAMP '1970-01-01')::DATE AS cursor_day
    FROM load_state
    WHERE cursor_name = 'orders_watermark'
), in_source AS (
    SELECT * REPLACE (date_trunc('second', order_ts) AS order_ts) FROM src_orders
), in_raw AS (
    SELECT * REPLACE (date_trunc('second', order_ts) AS order_ts) FROM raw_orders
), drifted AS (
    SELECT DISTINCT order_ts::DATE AS date
    FROM ((FROM in_source EXCEPT ALL FROM in_raw) UNION ALL (FROM in_raw EXCEPT ALL FROM in_source))
    WHERE order_ts < (SELECT cursor_day FROM saved)
)
SELECT * FROM raw_orders ANTI JOIN drifted ON order_ts::DATE = date
UNION ALL
SELECT * FROM in_source SEMI JOIN drifted ON order_ts::DATE = date
