SELECT * REPLACE (date_trunc('second', created_at) AS created_at) FROM src_customers
