SELECT taxi_id,
       CASE WHEN isfinite(COLUMNS('_lat|_lon')) THEN COLUMNS('_lat|_lon') END,
       speed,
       CASE WHEN isfinite(fare) THEN fare END AS fare,
       epoch_us(event_time) / 1000000 AS timestamp
FROM ride_events
