WITH keys (table_name, key_value) AS (
    SELECT 'raw_customers', customer_id FROM raw_customers
    UNION ALL SELECT 'raw_products', product_id FROM raw_products
    UNION ALL SELECT 'raw_orders', order_id FROM raw_orders
)
SELECT *, count(*) AS occurrences FROM keys WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
