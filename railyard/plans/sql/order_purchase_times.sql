-- Raw purchase times parsed (strict yyyy-MM-dd[ T]HH:mm[:ss[.f{1,6}]]), with purchase hour and weekday name.
WITH parsed AS (
    SELECT order_id AS raw_id,
           CASE WHEN regexp_full_match(order_purchase_timestamp,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?)?')
                THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS purchased_at
    FROM order_csv_rows
)
SELECT raw_id, purchased_at, CAST(hour(purchased_at) AS INTEGER) AS OrderHour,
       dayname(purchased_at) AS OrderDayOfWeek
FROM parsed
