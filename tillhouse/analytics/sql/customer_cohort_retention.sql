WITH sales AS (
    SELECT order_id, customer_id, order_ts, coalesce(sum(qty * item_price::DECIMAL(38, 2)), 0) AS order_value
    FROM src_orders LEFT JOIN src_order_items USING (order_id)
    WHERE status = 'paid'
    GROUP BY ALL
), cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_ts))::DATE AS cohort_month FROM sales GROUP BY 1
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, order_ts::DATE)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(order_value) AS total_revenue
FROM sales JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
