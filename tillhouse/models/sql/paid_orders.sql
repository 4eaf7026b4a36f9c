SELECT * REPLACE (date_trunc('second', order_ts) AS order_ts) FROM raw_orders WHERE status = 'paid'
