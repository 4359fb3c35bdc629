SELECT event_id, amount AS total_amount, distance AS trip_distance,
       CASE WHEN regexp_full_match(passenger_count, '[ 0-9eE.+-]+')
                 AND isfinite(try_cast(passenger_count AS DOUBLE))
            THEN try_cast(passenger_count AS DOUBLE) END AS passenger_count,
       coalesce(amount > 55, false) AS anomalie
FROM priced_events
