SELECT product_id, order_id, qty, item_price, customer_id, date_trunc('second', order_ts) AS order_ts, status,
       qty * item_price::DECIMAL(38, 2) AS amount, trim(name, ' ') AS product_name, trim(category, ' ') AS category
FROM raw_order_items
JOIN raw_orders USING (order_id)
JOIN raw_products USING (product_id)
