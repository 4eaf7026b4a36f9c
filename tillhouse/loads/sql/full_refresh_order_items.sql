SELECT * FROM src_order_items
