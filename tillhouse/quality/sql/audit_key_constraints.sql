WITH audits (table_name, column_name, kind, checked_rows, violations) AS (
    SELECT 'raw_customers', 'customer_id', 'primary_key', count(*), count(*) FILTER (customer_id IS NULL OR n > 1)
        FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS n FROM raw_customers)
    UNION ALL
    SELECT 'raw_products', 'product_id', 'primary_key', count(*), count(*) FILTER (product_id IS NULL OR n > 1)
        FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM raw_products)
    UNION ALL SELECT 'raw_orders', 'order_id', 'primary_key', count(*), count(*) FILTER (order_id IS NULL OR n > 1)
        FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS n FROM raw_orders)
    UNION ALL SELECT 'raw_customers', 'email', 'unique', count(*), count(email) FILTER (n > 1)
        FROM (SELECT *, count(*) OVER (PARTITION BY email) AS n FROM raw_customers)
    UNION ALL SELECT 'raw_customers', 'full_name', 'not_null', count(*), count(*) - count(full_name)
        FROM raw_customers
    UNION ALL SELECT 'raw_customers', 'email', 'not_null', count(*), count(*) - count(email)
        FROM raw_customers
    UNION ALL SELECT 'raw_customers', 'created_at', 'not_null', count(*), count(*) - count(created_at)
        FROM raw_customers
    UNION ALL SELECT 'raw_products', 'name', 'not_null', count(*), count(*) - count(name)
        FROM raw_products
    UNION ALL SELECT 'raw_products', 'category', 'not_null', count(*), count(*) - count(category)
        FROM raw_products
    UNION ALL SELECT 'raw_products', 'price', 'not_null', count(*), count(*) - count(price)
        FROM raw_products
    UNION ALL SELECT 'raw_orders', 'customer_id', 'not_null', count(*), count(*) - count(customer_id)
        FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'order_ts', 'not_null', count(*), count(*) - count(order_ts)
        FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'status', 'not_null', count(*), count(*) - count(status)
        FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'order_id', 'not_null', count(*), count(*) - count(order_id)
        FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'product_id', 'not_null', count(*), count(*) - count(product_id)
        FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'qty', 'not_null', count(*), count(*) - count(qty)
        FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'item_price', 'not_null', count(*), count(*) - count(item_price)
        FROM raw_order_items
)
SELECT * FROM audits
