SELECT topic, partition_no, msg_offset, concat_ws(':', topic, partition_no, msg_offset) AS event_id,
       (fields ->> 'taxi_id')::BIGINT AS taxi_id,
       (fields ->> 'timestamp')::DOUBLE AS timestamp,
       (fields ->> 'pickup_lat')::DECIMAL(18, 2)::DOUBLE AS pickup_lat,
       (fields ->> 'pickup_lon')::DECIMAL(18, 2)::DOUBLE AS pickup_lon,
       (fields ->> 'dropoff_lat')::DECIMAL(18, 2)::DOUBLE AS dropoff_lat,
       (fields ->> 'dropoff_lon')::DECIMAL(18, 2)::DOUBLE AS dropoff_lon,
       (fields ->> 'speed')::INT AS speed,
       (fields ->> 'fare')::DOUBLE AS fare,
       received_at AS ingested_at, total_amount, trip_distance, passenger_count,
       fields ->> 'pickup_borough' AS pickup_borough,
       fields ->> 'payment_type' AS payment_type
FROM served_messages
