WITH counted AS (
    SELECT order_ts::DATE AS date, count(*) AS n FROM raw_orders WHERE order_ts > TIMESTAMP '1970-01-01' GROUP BY 1
), days AS (
    SELECT date, coalesce(n, 0) AS order_rows
    FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM counted)
    LEFT JOIN counted USING (date)
), compared AS (
    SELECT *, (SELECT median(order_rows) FROM days WHERE today.date - date IN (7, 14, 21, 28) HAVING count(*) = 4)
                  AS usual_rows
    FROM days AS today
)
SELECT *, CASE WHEN coalesce(usual_rows, 0) = 0 THEN NULL
               WHEN order_rows < 0.5 * usual_rows THEN 'low'
               WHEN order_rows > 1.5 * usual_rows THEN 'high'
               ELSE 'normal' END AS alert
FROM compared
