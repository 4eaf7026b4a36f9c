SELECT date_trunc('hour', changed_at) AS hour_start, status, count(DISTINCT change_id) AS changes,
       count(DISTINCT change_id) FILTER (batch_date > changed_at::DATE) AS late_changes
FROM order_feed
GROUP BY ALL
