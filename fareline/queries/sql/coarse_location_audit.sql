-- Going through text rounds the shortest decimal form of a coordinate, not its binary value.
WITH routes AS (
    SELECT try_cast(COLUMNS('_lat|_lon')::VARCHAR AS DECIMAL(18, 2)),
           count(DISTINCT taxi_id) AS nb_taxis, count(*) AS events
    FROM ride_events WHERE taxi_id IS NOT NULL AND isfinite(COLUMNS('_lat|_lon')) GROUP BY ALL
)
SELECT nb_taxis, count(*) AS nb_routes, sum(events)::BIGINT AS nb_events,
       sum(sum(events)) OVER (ORDER BY nb_taxis) / sum(sum(events)) OVER () AS cumulative_share
FROM routes GROUP BY nb_taxis
