SELECT 'trips' AS source, * FROM trips
UNION ALL BY NAME
SELECT 'trip_reissues' AS source, * FROM trip_reissues
