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
)
SELECT 'dm_sales_daily' AS model, 'table' AS materialized, count(*) AS row_count, coalesce(sum(revenue), 0) AS revenue
FROM daily
UNION ALL SELECT 'dm_sales_by_category', 'table', count(*), coalesce(sum(revenue), 0) FROM by_category
UNION ALL SELECT 'dm_customers_orders', 'table', count(*), coalesce(sum(revenue), 0) FROM by_customer
UNION ALL SELECT 'stg_customers', 'view', count(*), NULL FROM raw_customers
UNION ALL SELECT 'stg_products', 'view', count(*), NULL FROM raw_products
UNION ALL SELECT 'stg_orders', 'view', count(*), NULL FROM raw_orders
UNION ALL SELECT 'stg_order_items', 'view', count(*), NULL FROM raw_order_items
