-- Stored trips with status Delayed and a valid GPS fix.
SELECT * FROM trip_store WHERE status = 'Delayed' AND gps_valid
