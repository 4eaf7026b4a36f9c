WITH states AS (
    SELECT 'before' AS side, * FROM order_feed WHERE batch_date < DATE '2024-06-24'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT 'after', * FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
), marts AS (
    SELECT side, customer_id, count(DISTINCT order_id) AS total_orders,
           coalesce(sum(qty * item_price::DECIMAL(38, 2)), 0) AS total_spend,
           coalesce(date_trunc('second', min(order_ts)), TIMESTAMP '1970-01-01') AS first_order_date,
           coalesce(date_trunc('second', max(order_ts)), TIMESTAMP '1970-01-01') AS last_order_date
    FROM (SELECT customer_id, unnest(['before', 'after']) AS side FROM src_customers)
    LEFT JOIN (FROM states WHERE status = 'paid') USING (side, customer_id)
    LEFT JOIN src_order_items USING (order_id)
    GROUP BY ALL
)
SELECT a.* EXCLUDE (side),
       a.total_orders <> b.total_orders OR a.total_spend <> b.total_spend
           OR a.first_order_date <> b.first_order_date OR a.last_order_date <> b.last_order_date AS changed
FROM marts AS a JOIN marts AS b ON a.customer_id = b.customer_id
WHERE a.side = 'after' AND b.side = 'before'
