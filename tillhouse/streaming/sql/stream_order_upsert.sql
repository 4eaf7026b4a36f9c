SELECT order_id, customer_id, date_trunc('second', order_ts) AS order_ts, status, change_id, changed_at
FROM order_feed
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
