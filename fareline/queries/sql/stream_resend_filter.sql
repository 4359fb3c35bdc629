-- Going through text rounds the shortest decimal form of a coordinate, not its binary value.
SELECT taxi_id, event_time,
       coalesce(try_cast(COLUMNS('_lat|_lon')::VARCHAR AS DECIMAL(18, 2)), COLUMNS('_lat|_lon')),
       speed, fare
FROM (SELECT DISTINCT taxi_id, event_time, COLUMNS('_lat|_lon'), speed, fare FROM ride_events)
