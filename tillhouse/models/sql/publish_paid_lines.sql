SELECT order_id, customer_id, date_trunc('second', order_ts) AS order_ts,
       date_trunc('month', order_ts)::DATE AS order_month,
       product_id, trim(name, ' ') AS product_name, trim(category, ' ') AS category,
       qty, item_price, qty * item_price::DECIMAL(38, 2) AS amount
FROM raw_order_items
JOIN raw_orders USING (order_id)
JOIN raw_products USING (product_id)
WHERE status = 'paid'
