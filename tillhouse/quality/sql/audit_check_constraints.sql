WITH audits (table_name, column_name, checked_rows, violations) AS (
    SELECT 'raw_products', 'price', count(*), count(*) FILTER (price < 0) FROM raw_products
    UNION ALL SELECT 'raw_orders', 'status', count(*), count(*) FILTER (status NOT IN ('new', 'paid', 'cancelled'))
              FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'qty', count(*), count(*) FILTER (qty <= 0) FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'item_price', count(*), count(*) FILTER (item_price < 0) FROM raw_order_items
)
SELECT * FROM audits
