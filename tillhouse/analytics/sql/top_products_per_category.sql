WITH monthly AS (
    SELECT date_trunc('month', order_ts)::DATE AS order_month, trim(category, ' ') AS category, product_id,
           trim(name, ' ') AS product_name, sum(qty)::BIGINT AS total_qty_sold,
           sum(qty * item_price::DECIMAL(38, 2)) AS total_revenue
    FROM src_order_items JOIN src_orders USING (order_id) JOIN src_products USING (product_id)
    WHERE status = 'paid'
    GROUP BY 1, 2, 3, 4
)
SELECT order_month, category,
       (row_number() OVER (PARTITION BY order_month, category ORDER BY total_revenue DESC, product_id))::INTEGER
           AS list_position,
       product_id, product_name, total_qty_sold, total_revenue
FROM monthly
QUALIFY list_position <= 5
