WITH saved AS (
    SELECT coalesce(max(cursor_ts), TIMESTAMP '1970-01-01') AS cursor_ts
    FROM load_state
    WHERE cursor_name = 'orders_watermark'
), batch AS (
    SELECT * REPLACE (date_trunc('second', order_ts) AS order_ts)
    FROM src_orders
    WHERE src_orders.order_ts > (SELECT cursor_ts FROM saved)
), loaded_orders AS (
    SELECT * FROM raw_orders
    UNION ALL
    SELECT * FROM batch ANTI JOIN raw_orders USING (order_id, order_ts)
), sales AS (
    SELECT *, qty * item_price::DECIMAL(38, 2) AS amount
    FROM loaded_orders
    JOIN src_order_items USING (order_id)
    WHERE status = 'paid'
), daily AS (
    SELECT order_ts::DATE AS date, sum(amount) AS revenue FROM sales GROUP BY 1
), by_category AS (
    SELECT trim(category, ' ') AS category, sum(amount) AS revenue
    FROM sales JOIN src_products USING (product_id)
    GROUP BY 1
), by_customer AS (
    SELECT customer_id, revenue
    FROM src_customers
    LEFT JOIN (SELECT customer_id, sum(amount) AS revenue FROM sales GROUP BY 1) USING (customer_id)
), keys (model, column_name, value) AS (
    SELECT 'stg_customers', 'customer_id', customer_id::VARCHAR FROM src_customers
    UNION ALL SELECT 'stg_products', 'product_id', product_id::VARCHAR FROM src_products
    UNION ALL SELECT 'stg_orders', 'order_id', order_id::VARCHAR FROM loaded_orders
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
    UNION ALL SELECT 'stg_customers', 'email', 'not_null', count(*) FROM src_customers WHERE email IS NULL
    UNION ALL SELECT 'stg_order_items', 'order_id', 'not_null', count(*) FROM src_order_items WHERE order_id IS NULL
    UNION ALL SELECT 'dm_sales_daily', 'total_revenue', 'not_null', count(*) FROM daily WHERE revenue IS NULL
    UNION ALL SELECT 'stg_orders', 'status', 'accepted_values', count(DISTINCT status)
              FROM loaded_orders WHERE status NOT IN ('new', 'paid', 'cancelled')
    UNION ALL SELECT 'stg_order_items', 'order_id', 'relationships', count(order_id)
              FROM src_order_items ANTI JOIN loaded_orders USING (order_id)
), gate AS (
    SELECT count(*) FILTER (email IS NULL OR email = '') AS blanks, 100 * blanks <= count(*) AS passed
    FROM src_customers
), gated (step, status, row_count, revenue) AS (
    SELECT 'dm_sales_daily', 'ok', count(*), coalesce(sum(revenue), 0) FROM daily
    UNION ALL SELECT 'dm_sales_by_category', 'ok', count(*), coalesce(sum(revenue), 0) FROM by_category
    UNION ALL SELECT 'dm_customers_orders', 'ok', count(*), coalesce(sum(revenue), 0) FROM by_customer
    UNION ALL SELECT 'tests', if(sum(failures) > 0, 'failed', 'ok'), sum(failures)::BIGINT, NULL FROM tests
)
SELECT * FROM gated WHERE (SELECT passed FROM gate)
UNION ALL SELECT step, 'blocked', NULL, NULL FROM gated WHERE NOT (SELECT passed FROM gate)
UNION ALL SELECT 'email_gate', if(passed, 'ok', 'failed'), blanks, NULL FROM gate
UNION ALL SELECT 'raw_customers', 'ok', count(*), NULL FROM src_customers
UNION ALL SELECT 'raw_products', 'ok', count(*), NULL FROM src_products
UNION ALL SELECT 'raw_orders', 'ok', count(*), NULL FROM loaded_orders
UNION ALL SELECT 'raw_order_items', 'ok', count(*), NULL FROM src_order_items
