SELECT year(day)::INT AS year, weather_condition, temp_category, count(*) AS days_count,
       sum(nb_trips)::BIGINT AS nb_trips, sum(nb_trips) / count(*) AS trips_per_day
FROM impact GROUP BY ALL
