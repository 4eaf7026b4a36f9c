WITH saved AS (
    SELECT coalesce(max(cursor_ts), TIMESTAMP '1970-01-01') AS cursor_ts
    FROM load_state
    WHERE cursor_name = 'orders_watermark'
), batch AS (
    SELECT * REPLACE (date_trunc('second', order_ts) AS order_ts)
    FROM src_orders
    WHERE src_orders.order_ts > (SELECT cursor_ts FROM saved)
), loaded_orders AS (
    SELECT * FROM raw_orders
    UNION ALL
    SELECT * FROM batch ANTI JOIN raw_orders USING (order_id, order_ts)
)
SELECT order_ts::DATE AS date, count(DISTINCT order_id) AS total_orders,
       sum(qty * item_price::DECIMAL(38, 2)) AS total_revenue
FROM loaded_orders JOIN src_order_items USING (order_id)
WHERE status = 'paid' AND (SELECT 100 * count(*) FILTER (email IS NULL OR email = '') <= count(*) FROM src_customers)
GROUP BY ALL
