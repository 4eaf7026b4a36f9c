WITH figures AS (
    SELECT customer_id, count(DISTINCT order_id) AS paid_orders, sum(qty * item_price::DECIMAL(38, 2)) AS spend
    FROM raw_orders
    LEFT JOIN raw_order_items USING (order_id)
    WHERE status = 'paid'
    GROUP BY ALL
), mart AS (
    SELECT customer_id, trim(full_name, ' ') AS full_name,
           coalesce(paid_orders, 0) AS total_orders, coalesce(spend, 0) AS total_spend
    FROM raw_customers
    LEFT JOIN figures USING (customer_id)
)
SELECT row_number() OVER (ORDER BY total_spend DESC, customer_id NULLS LAST, full_name NULLS LAST) AS list_position,
       full_name, total_orders, total_spend
FROM mart
