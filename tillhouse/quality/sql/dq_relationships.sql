SELECT * FROM raw_order_items ANTI JOIN raw_orders USING (order_id) WHERE order_id IS NOT NULL
