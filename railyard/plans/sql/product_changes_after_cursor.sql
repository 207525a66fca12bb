-- Product rows stamped after the cursor 2025-02-15 00:00:00, numbered oldest first.
SELECT id, name, category, price, last_updated,
       row_number() OVER (ORDER BY last_updated, id) - 1 AS seq
FROM product_rows
WHERE last_updated > TIMESTAMP '2025-02-15 00:00:00'
