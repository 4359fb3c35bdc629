SELECT *
FROM (
    SELECT date_trunc('hour', timezone('America/New_York', timezone('UTC', event_time)))
               AS local_hour,
           count(*) AS nb_events, avg(speed) AS avg_speed
    FROM ride_events WHERE event_time IS NOT NULL GROUP BY local_hour
)
LEFT JOIN (
    SELECT date_trunc('hour', taken_at) AS local_hour,
           avg(temperature_2m) AS temperature_2m, sum(precipitation) AS precipitation
    FROM weather GROUP BY local_hour
) USING (local_hour)
