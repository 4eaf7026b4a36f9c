WITH sides AS (
    SELECT *, true AS in_source FROM src_orders UNION ALL SELECT *, false FROM raw_orders
), distinct_rows AS (
    SELECT order_ts::DATE AS date, count(*) FILTER (in_source) AS in_source, count(*) FILTER (NOT in_source) AS in_raw
    FROM sides
    GROUP BY date, order_id, customer_id, date_trunc('second', order_ts), status
)
SELECT
    date,
    sum(in_source)::BIGINT AS source_rows,
    sum(in_raw)::BIGINT AS raw_rows,
    bool_and(in_source = in_raw) AS is_equal
FROM distinct_rows
GROUP BY date
