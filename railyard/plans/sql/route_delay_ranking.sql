-- Directed routes by share of delayed trips.
SELECT {'origin': Origin_Location, 'destination': Destination_Location} AS route,
       total_trips, delayed_trips, delay_intensity_percentage, average_distance
FROM (
    SELECT Origin_Location, Destination_Location,
           count(*) AS total_trips,
           count(*) FILTER (WHERE status = 'Delayed') AS delayed_trips,
           CASE WHEN count(*) = 0 THEN 0.0
                ELSE count(*) FILTER (WHERE status = 'Delayed') / count(*) * 100.0 END
               AS delay_intensity_percentage,
           avg(TRANSPORTATION_DISTANCE_IN_KM) AS average_distance
    FROM trip_store
    GROUP BY Origin_Location, Destination_Location
)
ORDER BY delay_intensity_percentage DESC, Origin_Location ASC NULLS FIRST,
         Destination_Location ASC NULLS FIRST
LIMIT 100
