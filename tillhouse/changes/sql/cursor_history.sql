WITH offers AS (
    SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id, batch_date ORDER BY change_id DESC) = 1
), marked AS (
    SELECT *, order_ts > greatest(TIMESTAMP '1970-01-01', max(order_ts) OVER earlier) AS is_loaded
    FROM offers
    WINDOW earlier AS (ORDER BY batch_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
), traced AS (
    SELECT *, EXISTS (FROM marked WHERE order_id = m.order_id AND batch_date < m.batch_date AND is_loaded) AS is_known
    FROM marked AS m
)
SELECT batch_date, count(*) AS offered, count(*) FILTER (is_loaded) AS loaded,
       count(*) FILTER (NOT is_loaded AND is_known) AS missed_updates,
       count(*) FILTER (NOT is_loaded AND NOT is_known) AS missed_orders,
       coalesce(max(max(order_ts) FILTER (is_loaded)) OVER (ORDER BY batch_date), TIMESTAMP '1970-01-01')
           AS cursor_after
FROM traced
GROUP BY batch_date
