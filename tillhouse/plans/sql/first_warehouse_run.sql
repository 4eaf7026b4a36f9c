SELECT customer_id,
       trim(full_name, ' ') AS full_name,
       translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email,
       count(DISTINCT order_id) AS total_orders,
       coalesce(sum(qty * item_price::DECIMAL(38, 2)), 0) AS total_spend,
       coalesce(date_trunc('second', min(order_ts)), TIMESTAMP '1970-01-01') AS first_order_date,
       coalesce(date_trunc('second', max(order_ts)), TIMESTAMP '1970-01-01') AS last_order_date
FROM src_customers
LEFT JOIN (FROM src_orders WHERE status = 'paid' AND order_ts > TIMESTAMP '1970-01-01') USING (customer_id)
LEFT JOIN src_order_items USING (order_id)
WHERE (SELECT 100 * count(*) FILTER (email IS NULL OR email = '') <= count(*) FROM src_customers)
GROUP BY 1, 2, 3
