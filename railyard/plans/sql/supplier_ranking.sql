-- Suppliers by average trip distance, with trip and delayed-trip counts.
SELECT supplierID AS _id,
       avg(TRANSPORTATION_DISTANCE_IN_KM) AS avg_distance,
       count(*) AS total_trips,
       count(*) FILTER (WHERE status = 'Delayed') AS delayed_count
FROM trip_store
GROUP BY supplierID
ORDER BY avg_distance DESC NULLS LAST, _id ASC NULLS FIRST
LIMIT 100
