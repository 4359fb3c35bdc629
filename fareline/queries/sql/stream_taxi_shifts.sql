WITH paused AS (
    SELECT *,
           event_time > lag(event_time) OVER (PARTITION BY taxi_id ORDER BY event_time)
               + INTERVAL 30 MINUTE AS after_pause
    FROM ride_events WHERE taxi_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT taxi_id, min(event_time) AS shift_start, max(event_time) AS shift_end, count(*) AS nb_events,
       coalesce(fsum(fare) FILTER (NOT isnan(fare)), 0) AS total_fare
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY taxi_id ORDER BY event_time) AS shift
    FROM paused
)
GROUP BY taxi_id, shift
