SELECT * EXCLUDE (avg_temp) FROM weather_days
