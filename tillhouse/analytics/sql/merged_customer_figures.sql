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
), figures AS (
    SELECT customer_id, count(DISTINCT order_id) AS orders, sum(qty * item_price::DECIMAL(38, 2)) AS spend
    FROM src_orders LEFT JOIN src_order_items USING (order_id)
    WHERE status = 'paid'
    GROUP BY customer_id
)
SELECT
    cluster_id,
    first(customer_id ORDER BY orders DESC NULLS LAST, customer_id) AS main_customer_id,
    count(*) AS accounts,
    count(orders) AS buying_accounts,
    coalesce(sum(orders), 0)::BIGINT AS total_orders,
    coalesce(sum(spend), 0) AS total_spend
FROM (SELECT customer_id, min(here) AS cluster_id FROM reachable GROUP BY 1) LEFT JOIN figures USING (customer_id)
GROUP BY cluster_id
