SELECT status, count(*) AS order_count FROM raw_orders GROUP BY ALL
