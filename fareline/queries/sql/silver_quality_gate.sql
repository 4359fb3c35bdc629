SELECT *,
       trip_rows > 0 AND weather_rows > 0 AS passed,
       CASE WHEN trip_rows = 0 THEN 'taxi_clean'
            WHEN weather_rows = 0 THEN 'weather_clean' END AS empty_table
FROM (
    SELECT month,
           (SELECT count(*) FROM clean_trips WHERE strftime(day, '%Y-%m') = month) AS trip_rows,
           (SELECT count(*) FROM weather WHERE strftime(day, '%Y-%m') = month) AS weather_rows
    FROM (SELECT DISTINCT file_month AS month FROM trips)
)
