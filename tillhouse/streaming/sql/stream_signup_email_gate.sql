SELECT received_at::DATE AS received_date, count(DISTINCT signup_id) AS total_count,
       count(DISTINCT signup_id) FILTER (email IS NULL OR email = '') AS null_count,
       null_count / total_count AS null_ratio, if(100 * null_count > total_count, 'fail', 'pass') AS status
FROM customer_signups
GROUP BY 1
