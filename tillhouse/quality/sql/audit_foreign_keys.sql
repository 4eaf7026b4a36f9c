WITH audits (table_name, column_name, checked_rows, violations, missing_keys) AS (
    SELECT 'raw_orders', 'customer_id', (SELECT count(customer_id) FROM raw_orders),
           count(customer_id), count(DISTINCT customer_id)
    FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'raw_order_items', 'order_id', (SELECT count(order_id) FROM raw_order_items),
           count(order_id), count(DISTINCT order_id)
    FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'raw_order_items', 'product_id', (SELECT count(product_id) FROM raw_order_items),
           count(product_id), count(DISTINCT product_id)
    FROM raw_order_items ANTI JOIN raw_products USING (product_id)
)
SELECT * FROM audits
