WITH customers AS (
    SELECT 'raw' AS layer, * FROM raw_customers UNION ALL SELECT 'src', * FROM src_customers
), products AS (
    SELECT 'raw' AS layer, * FROM raw_products UNION ALL SELECT 'src', * FROM src_products
), placed AS (
    SELECT 'raw' AS layer, * FROM raw_orders UNION ALL SELECT 'src', * FROM src_orders
), lines AS (
    SELECT 'raw' AS layer, * FROM raw_order_items UNION ALL SELECT 'src', * FROM src_order_items
), sales AS (
    SELECT *, qty * item_price::DECIMAL(38, 2) AS amount
    FROM placed JOIN lines USING (layer, order_id)
    WHERE status = 'paid'
), entities AS (
    SELECT layer, 'customers' AS entity FROM customers
    UNION ALL SELECT layer, 'products' FROM products
    UNION ALL SELECT layer, 'orders' FROM placed
    UNION ALL SELECT layer, 'order_items' FROM lines
), all_rows AS (
    SELECT layer, 'dm_sales_daily' AS object_name, sum(amount) AS revenue FROM sales GROUP BY layer, order_ts::DATE
    UNION ALL
    SELECT layer, 'dm_sales_by_category', sum(amount)
    FROM sales JOIN products USING (layer, product_id)
    GROUP BY layer, trim(category, ' ')
    UNION ALL
    SELECT layer, 'dm_customers_orders', spend
    FROM customers
    LEFT JOIN (SELECT layer, customer_id, sum(amount) AS spend FROM sales GROUP BY ALL) USING (layer, customer_id)
    UNION ALL
    SELECT layer, unnest(['raw_', 'stg_']) || entity, NULL FROM entities
), readings AS (
    SELECT phase, object_name, object_name LIKE 'dm%' AS is_mart,
           CASE WHEN phase = 'built' OR phase = 'loaded' AND is_mart THEN 'raw' ELSE 'src' END AS layer
    FROM unnest(['built', 'loaded', 'rebuilt']) AS phases (phase),
         unnest([
             'raw_customers', 'raw_products', 'raw_orders', 'raw_order_items',
             'stg_customers', 'stg_products', 'stg_orders', 'stg_order_items',
             'dm_sales_daily', 'dm_sales_by_category', 'dm_customers_orders'
         ]) AS objects (object_name)
)
SELECT phase, object_name, count(all_rows.layer) AS row_count,
       CASE WHEN is_mart THEN coalesce(sum(revenue), 0) END AS revenue
FROM readings LEFT JOIN all_rows USING (layer, object_name)
GROUP BY phase, object_name, is_mart
