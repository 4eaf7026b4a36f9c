SELECT order_id, date_trunc('second', order_ts) AS order_ts, status, email, count(qty) AS line_count,
       coalesce(sum(qty * item_price::DECIMAL(38, 2)), 0) AS order_value
FROM src_orders
LEFT JOIN src_customers USING (customer_id)
LEFT JOIN src_order_items USING (order_id)
GROUP BY ALL
