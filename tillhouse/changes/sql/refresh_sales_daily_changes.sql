WITH states AS (
    SELECT 'before' AS side, * FROM order_feed WHERE batch_date < DATE '2024-06-24'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT 'after', * FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
), marts AS (
    SELECT side, order_ts::DATE AS date, count(DISTINCT order_id) AS total_orders,
           sum(qty * item_price::DECIMAL(38, 2)) AS total_revenue
    FROM states JOIN src_order_items USING (order_id)
    WHERE status = 'paid'
    GROUP BY ALL
)
SELECT date, a.total_orders, a.total_revenue,
       CASE WHEN b.side IS NULL THEN 'inserted'
            WHEN a.side IS NULL THEN 'deleted'
            WHEN a.total_orders <> b.total_orders OR a.total_revenue <> b.total_revenue THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM (FROM marts WHERE side = 'before') AS b
FULL JOIN (FROM marts WHERE side = 'after') AS a USING (date)
