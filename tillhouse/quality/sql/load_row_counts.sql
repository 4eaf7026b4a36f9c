WITH counts (entity, source_rows, raw_rows, paired) AS (
    SELECT 'customers', (SELECT count(*) FROM src_customers), (SELECT count(*) FROM raw_customers), count(*)
    FROM (SELECT * REPLACE (date_trunc('second', created_at) AS created_at) FROM src_customers
          INTERSECT ALL SELECT * REPLACE (date_trunc('second', created_at) AS created_at) FROM raw_customers)
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM src_products), (SELECT count(*) FROM raw_products), count(*)
    FROM (SELECT * FROM src_products
          INTERSECT ALL SELECT * FROM raw_products)
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM src_orders), (SELECT count(*) FROM raw_orders), count(*)
    FROM (SELECT * REPLACE (date_trunc('second', order_ts) AS order_ts) FROM src_orders
          INTERSECT ALL SELECT * REPLACE (date_trunc('second', order_ts) AS order_ts) FROM raw_orders)
    UNION ALL
    SELECT 'order_items', (SELECT count(*) FROM src_order_items), (SELECT count(*) FROM raw_order_items), count(*)
    FROM (SELECT * FROM src_order_items
          INTERSECT ALL SELECT * FROM raw_order_items)
)
SELECT entity, source_rows, raw_rows, source_rows - paired AS only_in_source, raw_rows - paired AS only_in_raw
FROM counts
