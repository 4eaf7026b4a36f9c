WITH revenues AS (
    SELECT product_id, coalesce(sum(qty * item_price::DECIMAL(38, 2)), 0) AS total_revenue
    FROM src_products
    LEFT JOIN (FROM src_order_items JOIN src_orders USING (order_id) WHERE status = 'paid') USING (product_id)
    GROUP BY 1
), ranked AS (
    SELECT *, row_number() OVER best_first AS list_position,
           sum(total_revenue) OVER best_first - total_revenue AS revenue_before, sum(total_revenue) OVER () AS overall
    FROM revenues
    WINDOW best_first AS (ORDER BY total_revenue DESC, product_id)
)
SELECT * EXCLUDE (overall),
       CASE WHEN 100 * revenue_before < 80 * overall THEN 'A' WHEN 100 * revenue_before < 95 * overall THEN 'B'
            ELSE 'C' END AS revenue_class
FROM ranked
