-- The product table after the change log: inserts numbered after the greatest base id in change_seq
-- order; each product takes its latest update committed after the product existed.
WITH inserted AS (
    SELECT (SELECT coalesce(max(id), 0) FROM product_rows) + row_number() OVER (ORDER BY change_seq) AS id,
           name_stem, category, price, changed_at, change_seq
    FROM product_changes
    WHERE action = 'INSERT'
),
products AS (
    SELECT id, name, category, price, last_updated, -9223372036854775807 AS born FROM product_rows
    UNION ALL
    SELECT id, name_stem || ' ' || CAST(id AS VARCHAR), category, price, changed_at, change_seq FROM inserted
),
valid_updates AS (
    SELECT u.id, u.price, u.changed_at,
           row_number() OVER (PARTITION BY u.id ORDER BY u.change_seq DESC) AS newest
    FROM product_changes u JOIN products p ON u.id = p.id
    WHERE u.action = 'UPDATE' AND u.change_seq > p.born
)
SELECT p.id, p.name, p.category,
       coalesce(v.price, p.price) AS price,
       coalesce(v.changed_at, p.last_updated) AS last_updated
FROM products p LEFT JOIN valid_updates v ON p.id = v.id AND v.newest = 1
