WITH described AS (
    SELECT * REPLACE (trim(category, ' ') AS category), date_trunc('month', order_ts)::DATE AS order_month
    FROM src_order_items JOIN src_orders USING (order_id) JOIN src_products USING (product_id)
)
SELECT order_month, category, status, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS total_customers, sum(qty)::BIGINT AS total_qty,
       sum(qty * item_price::DECIMAL(38, 2)) AS total_amount
FROM described
GROUP BY CUBE (order_month, category, status)
HAVING count(*) > 0
