SELECT 'taxi_clean' AS table_name, day, count(*) AS row_count FROM clean_trips GROUP BY day
UNION ALL
SELECT 'weather_clean', day, count(*) FROM weather GROUP BY day
