SELECT customer_id,
       trim(full_name, ' ') AS full_name,
       translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email,
       date_trunc('second', created_at) AS created_at
FROM raw_customers
