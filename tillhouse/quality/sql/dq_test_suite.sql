WITH sales AS (
    SELECT *, qty * item_price::DECIMAL(38, 2) AS amount
    FROM raw_orders
    JOIN raw_order_items USING (order_id)
    WHERE status = 'paid'
), daily AS (
    SELECT order_ts::DATE AS date, sum(amount) AS revenue FROM sales GROUP BY 1
), by_category AS (
    SELECT trim(category, ' ') AS category, sum(amount) AS revenue
    FROM sales JOIN raw_products USING (product_id)
    GROUP BY 1
), by_customer AS (
    SELECT customer_id, revenue
    FROM raw_customers
    LEFT JOIN (SELECT customer_id, sum(amount) AS revenue FROM sales GROUP BY 1) USING (customer_id)
), keys (model, column_name, value) AS (
    SELECT 'stg_customers', 'customer_id', customer_id::VARCHAR FROM raw_customers
    UNION ALL SELECT 'stg_products', 'product_id', product_id::VARCHAR FROM raw_products
    UNION ALL SELECT 'stg_orders', 'order_id', order_id::VARCHAR FROM raw_orders
    UNION ALL SELECT 'dm_sales_daily', 'date', date::VARCHAR FROM daily
    UNION ALL SELECT 'dm_sales_by_category', 'category', category FROM by_category
    UNION ALL SELECT 'dm_customers_orders', 'customer_id', customer_id::VARCHAR FROM by_customer
), key_counts AS (
    SELECT *
    FROM (VALUES ('stg_customers', 'customer_id'), ('stg_products', 'product_id'), ('stg_orders', 'order_id'),
                 ('dm_sales_daily', 'date'), ('dm_sales_by_category', 'category'),
                 ('dm_customers_orders', 'customer_id')) AS declared (model, column_name)
    LEFT JOIN (SELECT *, count(*) AS n FROM keys GROUP BY ALL) USING (model, column_name)
), tests (model, column_name, test, failures) AS (
    SELECT model, column_name, 'unique', count(value) FILTER (n > 1) FROM key_counts GROUP BY 1, 2
    UNION ALL SELECT model, column_name, 'not_null', coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT
              FROM key_counts GROUP BY 1, 2
    UNION ALL SELECT 'stg_customers', 'email', 'not_null', count(*) FROM raw_customers WHERE email IS NULL
    UNION ALL SELECT 'stg_order_items', 'order_id', 'not_null', count(*) FROM raw_order_items WHERE order_id IS NULL
    UNION ALL SELECT 'dm_sales_daily', 'total_revenue', 'not_null', count(*) FROM daily WHERE revenue IS NULL
    UNION ALL SELECT 'stg_orders', 'status', 'accepted_values', count(DISTINCT status)
              FROM raw_orders WHERE status NOT IN ('new', 'paid', 'cancelled')
    UNION ALL SELECT 'stg_order_items', 'order_id', 'relationships', count(order_id)
              FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
)
SELECT *, failures = 0 AS passed FROM tests
