-- Trips under way with the arrival that the median duration of their route suggests.
WITH trips AS (
    SELECT _id, Origin_Location AS o, Destination_Location AS d,
           CASE WHEN regexp_full_match(trip_start_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_cast(trip_start_date AS TIMESTAMP) END AS started,
           CASE WHEN regexp_full_match(actual_eta, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_cast(actual_eta AS TIMESTAMP) END AS arrived,
           CASE WHEN regexp_full_match(Planned_ETA, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_cast(Planned_ETA AS TIMESTAMP) END AS planned
    FROM trip_store
), routes AS (
    SELECT o, d, count(*) AS past_trips, median(date_diff('second', started, arrived)) AS typical_seconds
    FROM trips WHERE arrived > started GROUP BY o, d
)
SELECT _id, coalesce(past_trips, 0) AS past_trips, typical_seconds,
       started + to_microseconds((typical_seconds * 1000000)::BIGINT) AS expected_arrival, expected_arrival > planned AS expected_late
FROM trips LEFT JOIN routes ON trips.o IS NOT DISTINCT FROM routes.o AND trips.d IS NOT DISTINCT FROM routes.d
WHERE started IS NOT NULL AND arrived IS NULL
