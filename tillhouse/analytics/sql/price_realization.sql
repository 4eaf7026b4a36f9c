SELECT product_id, price AS list_price, sum(qty * item_price::DECIMAL(38, 2)) AS total_revenue,
       sum(qty * price::DECIMAL(38, 2)) AS list_value,
       count(*) FILTER (item_price < price) AS lines_below, count(*) FILTER (item_price > price) AS lines_above,
       list(item_price ORDER BY item_price)[(count(*) + 1) // 2] AS median_price
FROM src_order_items JOIN src_orders USING (order_id) JOIN src_products USING (product_id)
WHERE status = 'paid'
GROUP BY 1, 2
