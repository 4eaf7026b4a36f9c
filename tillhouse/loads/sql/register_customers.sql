WITH inserted AS (
    SELECT *
    FROM customer_signups ANTI JOIN src_customers USING (email)
    WHERE email IS NOT NULL AND full_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY signup_id) = 1
)
SELECT *, NULL AS signup_id FROM src_customers
UNION ALL
SELECT (SELECT greatest(max(customer_id), 0) FROM src_customers) + row_number() OVER (ORDER BY signup_id),
       full_name, email, coalesce(created_at, TIMESTAMP '2024-07-08'), signup_id
FROM inserted
