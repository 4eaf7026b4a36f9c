SELECT order_ts::DATE AS period_start, sum(qty * item_price::DECIMAL(38, 2)) AS total_revenue
FROM raw_orders
JOIN raw_order_items USING (order_id)
WHERE status = 'paid' AND order_ts IS NOT NULL
GROUP BY ALL
