SELECT customer_id, clean_email,
       count(*) OVER (PARTITION BY clean_email) AS accounts,
       first(customer_id) OVER (PARTITION BY clean_email ORDER BY created_at, customer_id) AS oldest_customer_id
FROM (SELECT *, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS clean_email
      FROM src_customers)
WHERE clean_email <> ''
QUALIFY accounts > 1
