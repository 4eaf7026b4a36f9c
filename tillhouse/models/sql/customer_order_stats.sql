SELECT customer_id,
       count(DISTINCT order_id) AS total_orders,
       date_trunc('second', min(order_ts)) AS first_order_date,
       date_trunc('second', max(order_ts)) AS last_order_date
FROM raw_orders
WHERE status = 'paid' AND customer_id IS NOT NULL
GROUP BY ALL
