SELECT DISTINCT * EXCLUDE (file_month) REPLACE (sha256(vendorid::VARCHAR) AS vendorid)
FROM trips
WHERE trip_distance > 0 AND trip_distance < 100 AND total_amount > 0 AND NOT isnan(total_amount)
