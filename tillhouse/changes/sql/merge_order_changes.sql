SELECT * FROM raw_orders ANTI JOIN order_feed USING (order_id)
UNION ALL
SELECT order_id, customer_id, date_trunc('second', order_ts), status
FROM order_feed
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
