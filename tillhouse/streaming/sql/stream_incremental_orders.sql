WITH offers AS (
    SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id, batch_date ORDER BY change_id DESC) = 1
), marked AS (
    SELECT *, order_ts > greatest(TIMESTAMP '1970-01-01', max(order_ts) OVER earlier) AS is_loaded
    FROM offers
    WINDOW earlier AS (ORDER BY batch_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT batch_date, order_id, customer_id, date_trunc('second', order_ts) AS order_ts, status FROM marked WHERE is_loaded
