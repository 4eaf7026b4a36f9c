WITH layouts (table_name, names, kinds, row_count) AS (
    SELECT 'raw_customers', ['customer_id', 'full_name', 'email', 'created_at'],
           ['bigint', 'string', 'string', 'timestamp_ntz'], count(*)
    FROM raw_customers
    UNION ALL
    SELECT 'raw_products', ['product_id', 'name', 'category', 'price'],
           ['bigint', 'string', 'string', 'decimal(12,2)'], 0
    UNION ALL
    SELECT 'raw_orders', ['order_id', 'customer_id', 'order_ts', 'status'],
           ['bigint', 'bigint', 'timestamp_ntz', 'string'], count(*)
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', ['order_id', 'product_id', 'qty', 'item_price'],
           ['bigint', 'bigint', 'int', 'decimal(12,2)'], 0
)
SELECT table_name, unnest(names) AS column_name, unnest([1, 2, 3, 4]) AS column_number, unnest(kinds) AS data_type,
       row_count
FROM layouts
