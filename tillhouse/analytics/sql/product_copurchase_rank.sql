WITH RECURSIVE items AS (
    SELECT DISTINCT order_id, product_id FROM src_order_items JOIN src_orders USING (order_id) WHERE status = 'paid'
), links AS (
    SELECT a.product_id, b.product_id AS neighbour, count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS part
    FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY 1, 2
), linked AS (
    SELECT product_id, count(*) AS neighbours FROM links GROUP BY 1
), scores (iteration, product_id, score) AS (
    SELECT 0, product_id, 1 / (SELECT count(*) FROM linked) FROM linked
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15::DOUBLE / (SELECT count(*) FROM linked) + 0.85 * sum(score * part)
    FROM scores JOIN links USING (product_id)
    WHERE iteration < 10
    GROUP BY iteration, neighbour
)
SELECT product_id, neighbours, score FROM linked JOIN scores USING (product_id) WHERE iteration = 10
