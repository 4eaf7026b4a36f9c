WITH figures AS (
    SELECT customer_id, count(DISTINCT order_id) AS paid_orders, sum(qty * item_price::DECIMAL(38, 2)) AS spend,
           date_trunc('second', min(order_ts)) AS earliest, date_trunc('second', max(order_ts)) AS latest
    FROM raw_orders
    LEFT JOIN raw_order_items USING (order_id)
    WHERE status = 'paid'
    GROUP BY ALL
)
SELECT customer_id,
       trim(full_name, ' ') AS full_name,
       translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email,
       coalesce(paid_orders, 0) AS total_orders,
       coalesce(spend, 0) AS total_spend,
       coalesce(earliest, TIMESTAMP '1970-01-01') AS first_order_date,
       coalesce(latest, TIMESTAMP '1970-01-01') AS last_order_date
FROM raw_customers
LEFT JOIN figures USING (customer_id)
