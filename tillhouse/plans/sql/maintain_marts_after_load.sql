WITH reach AS (
    SELECT coalesce(max(cursor_ts), TIMESTAMP '1970-01-01')::DATE - 7 AS first_day
    FROM load_state
    WHERE cursor_name = 'orders_watermark'
), older AS (
    SELECT * FROM raw_orders WHERE order_ts IS NULL OR order_ts < (FROM reach)
), reloaded AS (
    SELECT * FROM src_orders WHERE order_ts >= (FROM reach)
), replaced AS (
    SELECT order_id FROM reloaded
    UNION (SELECT order_id FROM raw_orders EXCEPT SELECT order_id FROM older)
), lines AS (
    SELECT * FROM raw_order_items ANTI JOIN replaced USING (order_id)
    UNION ALL SELECT * FROM src_order_items SEMI JOIN reloaded USING (order_id)
), paid AS (
    SELECT * FROM (FROM older UNION ALL FROM reloaded) WHERE status = 'paid'
), figures AS (
    SELECT customer_id, count(DISTINCT order_id) AS paid_orders, sum(qty * item_price::DECIMAL(38, 2)) AS spend,
           date_trunc('second', min(order_ts)) AS earliest, date_trunc('second', max(order_ts)) AS latest
    FROM paid LEFT JOIN lines USING (order_id)
    GROUP BY ALL
), marts AS (
    SELECT 'dm_sales_daily' AS model, order_ts::DATE AS date, count(DISTINCT order_id) AS total_orders,
           sum(qty * item_price::DECIMAL(38, 2)) AS total_revenue
    FROM paid JOIN lines USING (order_id)
    GROUP BY 2
    UNION ALL BY NAME
    SELECT 'dm_sales_by_category' AS model, trim(category, ' ') AS category, sum(qty)::BIGINT AS total_qty_sold,
           sum(qty * item_price::DECIMAL(38, 2)) AS total_revenue
    FROM paid JOIN lines USING (order_id) JOIN src_products USING (product_id)
    GROUP BY 2
    UNION ALL BY NAME
    SELECT 'dm_customers_orders' AS model, customer_id, trim(full_name, ' ') AS full_name,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email,
           coalesce(paid_orders, 0) AS total_orders, coalesce(spend, 0) AS total_spend,
           coalesce(earliest, TIMESTAMP '1970-01-01') AS first_order_date,
           coalesce(latest, TIMESTAMP '1970-01-01') AS last_order_date
    FROM src_customers LEFT JOIN figures USING (customer_id)
)
SELECT model, date, category, customer_id, full_name, email, total_orders, total_qty_sold, total_revenue, total_spend,
       first_order_date, last_order_date
FROM marts
