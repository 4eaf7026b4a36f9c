SELECT * REPLACE (trim(name, ' ') AS name, trim(category, ' ') AS category) FROM raw_products
