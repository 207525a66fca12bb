-- Seconds of each month that at least one trip of a vehicle covers.
WITH spans AS (
    SELECT vehicle_no, try_cast(trip_start_date AS TIMESTAMP) AS s, try_cast(trip_end_date AS TIMESTAMP) AS e
    FROM trip_store
    WHERE regexp_full_match(trip_start_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
      AND regexp_full_match(trip_end_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
), edges AS (
    -- How many trips are under way after each start or end.
    SELECT vehicle_no, t, sum(sum(change)) OVER (PARTITION BY vehicle_no ORDER BY t) AS open,
           lead(t) OVER (PARTITION BY vehicle_no ORDER BY t) AS next
    FROM (SELECT vehicle_no, s AS t, 1 AS change FROM spans WHERE vehicle_no IS NOT NULL AND s < e
          UNION ALL SELECT vehicle_no, e, -1 FROM spans WHERE vehicle_no IS NOT NULL AND s < e)
    GROUP BY vehicle_no, t
), months AS (
    SELECT vehicle_no, t, next, unnest(generate_series(date_trunc('month', t)::TIMESTAMP, next - INTERVAL 1 SECOND, INTERVAL 1 MONTH)) AS month
    FROM edges WHERE open > 0
)
SELECT vehicle_no, month::DATE AS month,
       sum(date_diff('second', greatest(t, month), least(next, month + INTERVAL 1 MONTH)))::BIGINT AS busy_seconds,
       busy_seconds / date_diff('second', month, month + INTERVAL 1 MONTH) AS utilisation
FROM months
GROUP BY vehicle_no, months.month
