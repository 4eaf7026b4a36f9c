WITH raw_paid AS (
    SELECT order_id, order_ts::DATE AS date FROM raw_orders WHERE status = 'paid' AND order_ts IS NOT NULL
), in_source AS (
    SELECT order_ts::DATE AS date, sum(qty * item_price::DECIMAL(38, 2)) AS source
    FROM src_orders JOIN src_order_items USING (order_id)
    WHERE status = 'paid'
    GROUP BY 1
), in_warehouse AS (
    SELECT date, sum(qty * item_price::DECIMAL(38, 2)) AS warehouse
    FROM raw_paid JOIN raw_order_items USING (order_id)
    GROUP BY 1
), counted_once AS (
    SELECT date, sum(qty * item_price::DECIMAL(38, 2)) AS once
    FROM (SELECT DISTINCT * FROM raw_paid) JOIN raw_order_items USING (order_id)
    GROUP BY 1
)
SELECT date, coalesce(source, 0) AS source_revenue, coalesce(warehouse, 0) AS warehouse_revenue,
       warehouse_revenue - source_revenue AS difference, warehouse_revenue - coalesce(once, 0) AS repeat_revenue
FROM in_warehouse JOIN counted_once USING (date) FULL JOIN in_source USING (date)
