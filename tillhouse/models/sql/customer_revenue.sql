SELECT customer_id, sum(qty * item_price::DECIMAL(38, 2)) AS total_spend
FROM raw_orders
JOIN raw_order_items USING (order_id)
WHERE status = 'paid' AND customer_id IS NOT NULL
GROUP BY ALL
HAVING total_spend IS NOT NULL
