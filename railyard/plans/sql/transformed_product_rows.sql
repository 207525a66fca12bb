-- Product rows as read after the wire (float price, ISO time text), upper-cased, electronics discounted.
WITH wire AS (
    SELECT id, name, upper(category) AS category, CAST(CAST(price AS FLOAT) AS DOUBLE) AS price,
           strftime(last_updated, '%Y-%m-%dT%H:%M:%S')
               || CASE WHEN strftime(last_updated, '%f') = '000000' THEN '' ELSE '.' || strftime(last_updated, '%f') END
               AS last_updated
    FROM product_rows
)
SELECT id, name, category,
       CASE WHEN category = 'ELECTRONICS' THEN CAST(printf('%.2f', price * 0.9) AS DOUBLE) ELSE price END AS price,
       last_updated
FROM wire
