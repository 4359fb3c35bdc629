-- Going through text rounds the shortest decimal form of a coordinate, not its binary value.
SELECT taxi_id, event_id, event_time,
       coalesce(try_cast(COLUMNS('dropoff_l')::VARCHAR AS DECIMAL(18, 2)), COLUMNS('dropoff_l')),
       speed, fare, count(*) OVER (PARTITION BY taxi_id) AS nb_events
FROM ride_events WHERE taxi_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY taxi_id ORDER BY event_time DESC, event_id DESC) = 1
