WITH sales AS (
    SELECT order_id, customer_id, order_ts, coalesce(sum(qty * item_price::DECIMAL(38, 2)), 0) AS order_value
    FROM src_orders LEFT JOIN src_order_items USING (order_id)
    WHERE status = 'paid'
    GROUP BY ALL
), buyers AS (
    SELECT customer_id, ((SELECT max(order_ts)::DATE FROM sales) - max(order_ts)::DATE)::INTEGER AS recency_days,
           count(*) AS total_orders, sum(order_value) AS total_spend
    FROM sales
    GROUP BY 1
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM buyers
