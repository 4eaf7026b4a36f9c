WITH sales AS (
    SELECT product_id, customer_id, coalesce(qty * item_price::DECIMAL(38, 2), 0) AS amount
    FROM raw_orders JOIN raw_order_items USING (order_id)
    WHERE status = 'paid'
), weighted (model, amount, weight) AS (
    SELECT 'dm_sales_daily', amount, 1 FROM sales
    UNION ALL
    SELECT 'dm_sales_by_category', amount, (SELECT count(*) FROM raw_products WHERE product_id = sales.product_id)
    FROM sales
    UNION ALL
    SELECT 'dm_customers_orders', amount, (SELECT count(*) FROM raw_customers WHERE customer_id = sales.customer_id)
    FROM sales
)
SELECT model,
       coalesce(sum(amount * weight), 0) AS mart_revenue,
       coalesce(sum(amount) FILTER (weight = 0), 0) AS dropped_revenue,
       coalesce(sum(amount * (weight - 1)) FILTER (weight > 1), 0) AS multiplied_revenue
FROM (VALUES ('dm_sales_daily'), ('dm_sales_by_category'), ('dm_customers_orders')) AS marts (model)
LEFT JOIN weighted USING (model)
GROUP BY model
