-- Raw order ids as lower-case hyphenated UUID text, null when not a UUID.
WITH stripped AS (
    SELECT order_id AS raw_id,
           lower(replace(regexp_replace(regexp_replace(order_id, '^urn:uuid:', ''), '^\{(.*)\}$', '\1'), '-', '')) AS h
    FROM order_csv_rows
)
SELECT raw_id,
       CASE WHEN regexp_full_match(h, '[0-9a-f]{32}')
            THEN substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-'
                 || substr(h, 17, 4) || '-' || substr(h, 21, 12) END AS order_id,
       coalesce(regexp_full_match(h, '[0-9a-f]{32}'), false) AS valid
FROM stripped
