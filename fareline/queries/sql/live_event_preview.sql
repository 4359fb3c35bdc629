-- Going through text rounds the shortest decimal form of a coordinate, not its binary value.
SELECT row_number() OVER (ORDER BY event_time DESC NULLS LAST, event_id)::INT AS position,
       event_id, taxi_id, event_time,
       coalesce(try_cast(COLUMNS('_lat|_lon')::VARCHAR AS DECIMAL(18, 2)), COLUMNS('_lat|_lon')),
       speed, fare, count(*) OVER () AS events_count
FROM ride_events QUALIFY position <= 10
