SELECT order_id,
       min(changed_at) FILTER (status = 'new') AS opened_at,
       min(changed_at) FILTER (status IN ('paid', 'cancelled')) AS settled_at
FROM order_feed
GROUP BY order_id
HAVING opened_at + INTERVAL 24 HOUR < (SELECT max(changed_at) FROM order_feed)
   AND (settled_at IS NULL OR settled_at > opened_at + INTERVAL 24 HOUR)
