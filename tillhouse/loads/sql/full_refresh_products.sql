SELECT * FROM src_products
