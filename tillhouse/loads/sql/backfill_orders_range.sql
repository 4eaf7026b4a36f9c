SELECT * FROM raw_orders WHERE order_ts IS NULL OR order_ts::DATE NOT BETWEEN '2024-03-15' AND '2024-04-10'
UNION ALL
SELECT * REPLACE (date_trunc('second', order_ts) AS order_ts)
FROM src_orders
WHERE order_ts::DATE BETWEEN '2024-03-15' AND '2024-04-10'
