WITH counts (table_name, total_count, null_count) AS (
    SELECT 'raw_customers', count(*), count(*) FILTER (email IS NULL OR email = '') FROM raw_customers
    UNION ALL
    SELECT 'src_customers', count(*), count(*) FILTER (email IS NULL OR email = '') FROM src_customers
)
SELECT *, null_count / nullif(total_count, 0) AS null_ratio,
       CASE WHEN total_count = 0 THEN 'skipped' WHEN 100 * null_count > total_count THEN 'fail' ELSE 'pass' END
           AS status
FROM counts
