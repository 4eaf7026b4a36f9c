WITH failing (table_name, column_name, customer_id, product_id, order_id, label) AS (
    SELECT 'raw_customers', 'customer_id', customer_id, NULL, NULL, full_name
    FROM raw_customers WHERE customer_id IS NULL
    UNION ALL
    SELECT 'raw_customers', 'email', customer_id, NULL, NULL, full_name FROM raw_customers WHERE email IS NULL
    UNION ALL
    SELECT 'raw_products', 'product_id', NULL, product_id, NULL, name FROM raw_products WHERE product_id IS NULL
    UNION ALL
    SELECT 'raw_orders', 'order_id', customer_id, NULL, order_id, status FROM raw_orders WHERE order_id IS NULL
    UNION ALL
    SELECT 'raw_order_items', 'order_id', NULL, product_id, order_id, NULL FROM raw_order_items WHERE order_id IS NULL
)
SELECT * FROM failing
