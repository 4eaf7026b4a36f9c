SELECT order_ts::DATE AS date,
       count(DISTINCT order_id) AS total_orders,
       sum(qty * item_price::DECIMAL(38, 2)) AS total_revenue
FROM raw_orders
JOIN raw_order_items USING (order_id)
WHERE status = 'paid'
GROUP BY ALL
