WITH delays AS (
    SELECT status, (batch_date - order_ts::DATE)::INTEGER AS delay_days, count(DISTINCT change_id) AS versions
    FROM order_feed
    GROUP BY ALL
)
SELECT
    *,
    sum(versions) OVER (PARTITION BY status ORDER BY delay_days) / sum(versions) OVER (PARTITION BY status)
        AS share_within
FROM delays
