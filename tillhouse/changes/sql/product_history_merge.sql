WITH earlier AS (
    SELECT * REPLACE (trim(name, ' ') AS name, trim(category, ' ') AS category)
    FROM raw_products
    WHERE product_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY product_id) = 1
), later AS (
    SELECT * REPLACE (trim(name, ' ') AS name, trim(category, ' ') AS category) FROM src_products
)
SELECT *, DATE '2024-06-24' AS valid_from, NULL::DATE AS valid_to FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT *, DATE '2024-06-24', DATE '2024-07-01' FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT *, DATE '2024-07-01', NULL FROM (FROM later EXCEPT FROM earlier)
