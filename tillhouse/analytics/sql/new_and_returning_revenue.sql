WITH sales AS (
    SELECT order_id, customer_id, order_ts, coalesce(sum(qty * item_price::DECIMAL(38, 2)), 0) AS order_value
    FROM src_orders LEFT JOIN src_order_items USING (order_id)
    WHERE status = 'paid'
    GROUP BY ALL
), spaced AS (
    SELECT *, order_ts::DATE - lag(order_ts::DATE) OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS gap
    FROM sales
)
SELECT date_trunc('month', order_ts)::DATE AS order_month, if(gap IS NULL, 'first', 'repeat') AS purchase_kind,
       count(*) AS total_orders, count(DISTINCT customer_id) AS total_customers, sum(order_value) AS total_revenue,
       avg(gap) AS mean_gap_days
FROM spaced
GROUP BY 1, 2
