WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY change_id)
            - row_number() OVER (PARTITION BY order_id, status ORDER BY change_id) AS run
    FROM (SELECT DISTINCT * FROM order_feed)
), periods AS (
    SELECT order_id, status, min(change_id) AS first_change, arg_min(changed_at, change_id) AS valid_from,
           count(*) AS versions
    FROM numbered
    GROUP BY order_id, status, run
)
SELECT order_id, (row_number() OVER in_turn)::INTEGER AS period_number, status, valid_from,
       lead(valid_from) OVER in_turn AS valid_to, versions
FROM periods
WINDOW in_turn AS (PARTITION BY order_id ORDER BY first_change)
