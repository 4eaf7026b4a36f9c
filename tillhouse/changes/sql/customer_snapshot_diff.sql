WITH in_both AS (
    SELECT customer_id, 'updated' AS change_kind,
           bool_or(r.full_name IS DISTINCT FROM s.full_name) AS name_changed,
           bool_or(r.email IS DISTINCT FROM s.email) AS email_changed,
           bool_or(date_trunc('second', r.created_at) IS DISTINCT FROM date_trunc('second', s.created_at))
               AS created_changed,
           count(*) AS old_rows
    FROM raw_customers AS r JOIN src_customers AS s USING (customer_id)
    GROUP BY customer_id
)
SELECT * FROM in_both WHERE name_changed OR email_changed OR created_changed
UNION ALL
SELECT customer_id, 'inserted', NULL, NULL, NULL, 0 FROM src_customers ANTI JOIN raw_customers USING (customer_id)
UNION ALL
SELECT customer_id, 'deleted', NULL, NULL, NULL, count(*)
FROM raw_customers ANTI JOIN src_customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
