WITH items AS (
    SELECT DISTINCT order_id, product_id FROM src_order_items JOIN src_orders USING (order_id) WHERE status = 'paid'
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM items
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.baskets AS orders_a, b.baskets AS orders_b,
       pair_orders * (SELECT count(DISTINCT order_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 3
