SELECT * REPLACE (CASE WHEN NOT isnan(trip_distance) THEN trip_distance ELSE 0 END AS trip_distance)
FROM trips
