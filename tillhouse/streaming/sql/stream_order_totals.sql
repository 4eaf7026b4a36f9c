SELECT order_id,
       CASE WHEN count(o.order_id) = 0 THEN 'no_order' WHEN count(l.order_id) = 0 THEN 'no_lines' ELSE 'matched' END
           AS match_state,
       customer_id, status, count(l.order_id) AS line_count,
       coalesce(sum(qty * item_price::DECIMAL(38, 2)), 0) AS order_value
FROM src_orders AS o FULL JOIN raw_order_items AS l USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY 1, 3, 4
