WITH timelines AS (
    SELECT
        min(changed_at) FILTER (status = 'new') AS opened_at,
        min(changed_at) FILTER (status = 'paid') AS paid_at,
        min(changed_at) FILTER (status = 'cancelled') AS cancelled_at
    FROM order_feed
    GROUP BY order_id
)
SELECT
    opened_at::DATE AS date,
    count(*) AS opened_orders,
    count(paid_at) AS paid_orders,
    count(cancelled_at) AS cancelled_orders,
    count(paid_at) FILTER (cancelled_at IS NOT NULL) AS refunded_orders,
    count(*) FILTER (paid_at IS NULL AND cancelled_at IS NULL) AS open_orders,
    avg(date_sub('second', opened_at, paid_at)) / 3600 AS mean_hours_to_pay
FROM timelines
WHERE opened_at IS NOT NULL
GROUP BY date
