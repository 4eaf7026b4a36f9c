WITH current_orders AS (
    SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
)
SELECT
    order_ts::DATE AS date,
    count(DISTINCT order_id) AS total_orders,
    sum(qty * item_price::DECIMAL(38, 2)) AS total_revenue
FROM current_orders JOIN src_order_items USING (order_id)
WHERE status = 'paid'
GROUP BY date
