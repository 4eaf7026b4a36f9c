SELECT order_ts::DATE AS date, trim(category, ' ') AS category, count(DISTINCT order_id) AS total_orders,
       sum(qty)::BIGINT AS total_qty_sold, sum(qty * item_price::DECIMAL(38, 2)) AS total_revenue
FROM (FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1)
JOIN src_order_items USING (order_id)
JOIN src_products USING (product_id)
WHERE status = 'paid'
GROUP BY 1, 2
