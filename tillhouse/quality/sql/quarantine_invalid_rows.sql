WITH screened_customers AS (
    SELECT *, CASE
        WHEN customer_id IS NULL OR full_name IS NULL OR email IS NULL OR created_at IS NULL THEN 'missing_value'
        WHEN count(*) OVER (PARTITION BY customer_id) > 1 OR count(*) OVER (PARTITION BY email) > 1 THEN 'repeated_key'
        ELSE 'accepted' END AS outcome
    FROM raw_customers
), screened_products AS (
    SELECT *, CASE
        WHEN product_id IS NULL OR name IS NULL OR category IS NULL OR price IS NULL THEN 'missing_value'
        WHEN price < 0 THEN 'bad_value'
        WHEN count(*) OVER (PARTITION BY product_id) > 1 THEN 'repeated_key'
        ELSE 'accepted' END AS outcome
    FROM raw_products
), screened_orders AS (
    SELECT *, CASE
        WHEN order_id IS NULL OR customer_id IS NULL OR order_ts IS NULL OR status IS NULL THEN 'missing_value'
        WHEN status NOT IN ('new', 'paid', 'cancelled') THEN 'bad_value'
        WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'repeated_key'
        WHEN customer_id NOT IN (SELECT customer_id FROM screened_customers WHERE outcome = 'accepted') THEN 'no_parent'
        ELSE 'accepted' END AS outcome
    FROM raw_orders
), screened_lines AS (
    SELECT CASE
        WHEN order_id IS NULL OR product_id IS NULL OR qty IS NULL OR item_price IS NULL THEN 'missing_value'
        WHEN qty < 1 OR item_price < 0 THEN 'bad_value'
        WHEN order_id NOT IN (SELECT order_id FROM screened_orders WHERE outcome = 'accepted')
          OR product_id NOT IN (SELECT product_id FROM screened_products WHERE outcome = 'accepted') THEN 'no_parent'
        ELSE 'accepted' END AS outcome
    FROM raw_order_items
)
SELECT 'raw_customers' AS table_name, outcome, count(*) AS row_count FROM screened_customers GROUP BY outcome
UNION ALL SELECT 'raw_products', outcome, count(*) FROM screened_products GROUP BY outcome
UNION ALL SELECT 'raw_orders', outcome, count(*) FROM screened_orders GROUP BY outcome
UNION ALL SELECT 'raw_order_items', outcome, count(*) FROM screened_lines GROUP BY outcome
