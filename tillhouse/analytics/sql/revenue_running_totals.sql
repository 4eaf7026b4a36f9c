WITH sold AS (
    SELECT order_ts::DATE AS date, sum(qty * item_price::DECIMAL(38, 2)) AS amount
    FROM src_orders JOIN src_order_items USING (order_id)
    WHERE status = 'paid'
    GROUP BY 1
), days AS (
    SELECT date, coalesce(amount, 0) AS revenue
    FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM sold)
    LEFT JOIN sold USING (date)
), totals AS (
    SELECT *, sum(revenue) OVER (ORDER BY date ROWS 6 PRECEDING) AS revenue_7d,
           sum(revenue) OVER (PARTITION BY date_trunc('month', date) ORDER BY date) AS month_to_date
    FROM days
)
SELECT *, revenue_7d::DOUBLE / nullif(lag(revenue_7d, 7) OVER (ORDER BY date), 0)::DOUBLE AS week_ratio FROM totals
