-- Market types by average distance rounded to 2 places (exact binary value, halves to even).
SELECT coalesce(MarketType, 'Unknown') AS market_type,
       CAST(printf('%.2f', avg(TRANSPORTATION_DISTANCE_IN_KM)) AS DOUBLE) AS avg_distance_km,
       count(*) AS trip_count,
       {'min': min(TRANSPORTATION_DISTANCE_IN_KM), 'max': max(TRANSPORTATION_DISTANCE_IN_KM)} AS distance_range
FROM trip_store
GROUP BY MarketType
ORDER BY avg_distance_km DESC NULLS LAST, market_type ASC
LIMIT 10
