WITH categories AS (
    SELECT trim(category, ' ') AS category, sum(qty * item_price::DECIMAL(38, 2)) AS total_revenue
    FROM raw_order_items
    JOIN raw_orders USING (order_id)
    JOIN raw_products USING (product_id)
    WHERE status = 'paid'
    GROUP BY 1
)
SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, category NULLS LAST) AS list_position, *
FROM categories
