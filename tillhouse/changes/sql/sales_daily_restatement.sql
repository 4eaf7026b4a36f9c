WITH order_dates AS (
    SELECT DISTINCT order_id, order_ts::DATE AS date FROM order_feed
), views AS (
    SELECT *, unnest(['first', 'week', 'final']) AS kind, unnest([date, date + 7, DATE 'infinity']) AS as_of
    FROM order_dates
), states AS (
    SELECT *
    FROM views JOIN order_feed USING (order_id)
    WHERE batch_date <= as_of
    QUALIFY row_number() OVER (PARTITION BY order_id, date, kind ORDER BY change_id DESC) = 1
), sales AS (
    SELECT date, kind, qty * item_price::DECIMAL(38, 2) AS amount
    FROM states JOIN src_order_items USING (order_id)
    WHERE status = 'paid' AND order_ts::DATE = date
)
SELECT date,
       coalesce(sum(amount) FILTER (kind = 'first'), 0) AS first_revenue,
       coalesce(sum(amount) FILTER (kind = 'week'), 0) AS week_revenue,
       coalesce(sum(amount) FILTER (kind = 'final'), 0) AS final_revenue,
       final_revenue - first_revenue AS restated
FROM (SELECT DISTINCT date FROM order_dates) LEFT JOIN sales USING (date)
GROUP BY date
