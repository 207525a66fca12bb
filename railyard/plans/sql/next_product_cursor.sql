-- Next poll cursor and rows sent, from the cursor 2025-02-15 00:00:00.
SELECT coalesce(max(last_updated), TIMESTAMP '2025-02-15 00:00:00') AS next_cursor, count(*) AS rows_sent
FROM product_rows
WHERE last_updated > TIMESTAMP '2025-02-15 00:00:00'
