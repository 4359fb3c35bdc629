-- Going through text rounds the shortest decimal form of a coordinate, not its binary value.
SELECT event_id, taxi_id, event_time, pickup_borough,
       coalesce(try_cast(COLUMNS('pickup_l')::VARCHAR AS DECIMAL(18, 2)), COLUMNS('pickup_l')),
       amount
FROM priced_events WHERE amount > 55
