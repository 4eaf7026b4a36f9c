SELECT *
FROM raw_orders
WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY CASE status WHEN 'cancelled' THEN 1 WHEN 'paid' THEN 2 WHEN 'new' THEN 3 ELSE 4 END,
             order_ts DESC NULLS LAST, customer_id DESC NULLS LAST, status DESC NULLS LAST
)
