SELECT event_id, taxi_id, event_time,
       coalesce(try_cast(COLUMNS('_lat|_lon')::VARCHAR AS DECIMAL(18, 2)), COLUMNS('_lat|_lon')),
       speed, fare, received_at AS ingested_at, count(*) OVER () AS events_count
FROM ride_events
