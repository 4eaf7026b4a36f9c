WITH RECURSIVE accounts AS (
    SELECT DISTINCT
        customer_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
    FROM (FROM src_customers UNION ALL FROM raw_customers)
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM accounts AS a JOIN accounts AS b USING (email)
    WHERE email <> ''
), reachable (customer_id, here) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, there FROM reachable JOIN links USING (here)
)
SELECT customer_id, min(here) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY 1
