SELECT year(day)::VARCHAR AS year, strftime(day, '2000-%m-%d')::DATE AS day_of_year, nb_trips
FROM daily WHERE month(day) <= 3
