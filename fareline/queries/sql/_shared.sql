-- Measures are summed as whole hundredths, so round(sum / count) / 100 is an exactly rounded mean.
WITH valid_trips AS (
    SELECT * FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      AND fare_amount > 0 AND fare_amount < 500
      AND trip_distance > 0 AND trip_distance < 200
      AND passenger_count > 0 AND passenger_count <= 8
),
distinct_trips AS (SELECT DISTINCT * EXCLUDE (file_month) FROM valid_trips),
clean_trips AS (
    SELECT *,
           tpep_pickup_datetime::DATE AS day,
           pulocationid AS zone_id,
           round(fare_amount * 100)::BIGINT AS cents,
           CASE WHEN NOT isnan(tip_amount) THEN round(tip_amount * 100)::BIGINT END AS tip_cents
    FROM distinct_trips
),
reported_trips AS (
    SELECT * FROM clean_trips WHERE day BETWEEN DATE '2024-01-01' AND DATE '2025-03-31'
),
daily AS (
    SELECT day,
           count(*) AS nb_trips,
           round(sum(round(trip_distance * 100)) / count(*)) / 100 AS avg_distance_km,
           round(sum(cents) / count(*)) / 100 AS avg_fare_usd,
           sum(cents) / 100 AS total_revenue_usd,
           round(sum(round(passenger_count * 100)) / count(*)) / 100 AS avg_passengers
    FROM reported_trips GROUP BY day
),
zone_days AS (
    SELECT day, zone_id, count(*) AS nb_trips, sum(cents)::BIGINT AS cents
    FROM reported_trips GROUP BY day, zone_id
),
documents AS (
    SELECT *,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document
    FROM weather_docs
),
listed_hours AS (
    SELECT doc_id, loaded_at,
           unnest(range(json_array_length(document, '$.hourly.time')::BIGINT))::INT AS position,
           unnest(document ->> '$.hourly.time[*]') AS datetime,
           unnest(document ->> '$.hourly.temperature_2m[*]')::DOUBLE AS temperature_2m,
           unnest(document ->> '$.hourly.precipitation[*]')::DOUBLE AS precipitation,
           unnest(document ->> '$.hourly.windspeed_10m[*]')::DOUBLE AS windspeed_10m,
           unnest(document ->> '$.hourly.weathercode[*]')::BIGINT AS weathercode
    FROM documents
),
complete_hours AS (
    SELECT *, taken_at::DATE AS day
    FROM (SELECT *, try_strptime(datetime, '%Y-%m-%dT%H:%M') AS taken_at FROM listed_hours)
    WHERE strftime(taken_at, '%Y-%m-%dT%H:%M') = datetime
      AND temperature_2m + precipitation + windspeed_10m + weathercode IS NOT NULL
),
weather AS (
    SELECT * FROM complete_hours
    QUALIFY rank() OVER (PARTITION BY day ORDER BY loaded_at DESC, doc_id DESC) = 1
),
weather_days AS (
    SELECT day,
           sum(round(temperature_2m * 100)) / count(*) / 100 AS avg_temp,
           round(sum(round(temperature_2m * 100)) / count(*)) / 100 + 0 AS avg_temp_c,
           min(temperature_2m) + 0 AS min_temp_c,
           max(temperature_2m) + 0 AS max_temp_c,
           sum(round(precipitation * 100)) / 100 AS total_precip_mm,
           round(sum(round(windspeed_10m * 100)) / count(*)) / 100 AS avg_wind_kmh
    FROM weather GROUP BY day
),
impact AS (
    SELECT day, nb_trips, avg_fare_usd, total_revenue_usd,
           avg_temp_c, min_temp_c, max_temp_c, total_precip_mm, avg_wind_kmh,
           CASE WHEN total_precip_mm > 5 THEN 'Pluie forte'
                WHEN total_precip_mm > 0 THEN 'Pluie légère' ELSE 'Sec' END AS weather_condition,
           CASE WHEN avg_temp_c < 0 THEN 'Gel' WHEN avg_temp_c < 5 THEN 'Froid'
                WHEN avg_temp_c < 15 THEN 'Frais' ELSE 'Doux' END AS temp_category
    FROM daily LEFT JOIN weather_days USING (day)
),
month_requests AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY requested_at, request_id) AS turn
    FROM (
        SELECT *,
               coalesce(nullif(target_month, ''),
                        strftime(requested_at - INTERVAL 2 MONTH, '%Y-%m')) AS month
        FROM load_requests
    )
),
priced_events AS (
    SELECT *,
           CASE WHEN total_amount IS NULL AND isfinite(fare) THEN fare
                WHEN regexp_full_match(total_amount, '[ 0-9eE.+-]+')
                     AND isfinite(try_cast(total_amount AS DOUBLE))
                THEN try_cast(total_amount AS DOUBLE) END AS amount,
           CASE WHEN regexp_full_match(trip_distance, '[ 0-9eE.+-]+')
                     AND isfinite(try_cast(trip_distance AS DOUBLE))
                THEN try_cast(trip_distance AS DOUBLE) END AS distance,
           CASE WHEN amount < 5 THEN 0 WHEN amount >= 80 THEN 16
                ELSE floor(amount / 5) END::INT AS bucket
    FROM ride_events
),
checked_messages AS (
    SELECT *, fields IS NOT NULL AND bad_field IS NULL AS is_valid
    FROM (
        SELECT *,
               CASE WHEN NOT regexp_full_match(coalesce(tokens[1], ''), '-?\d+') THEN 'taxi_id'
                    WHEN NOT regexp_matches(coalesce(tokens[2], ''), '^-?\d') THEN 'pickup_lat'
                    WHEN NOT regexp_matches(coalesce(tokens[3], ''), '^-?\d') THEN 'pickup_lon'
                    WHEN NOT regexp_matches(coalesce(tokens[4], ''), '^-?\d') THEN 'dropoff_lat'
                    WHEN NOT regexp_matches(coalesce(tokens[5], ''), '^-?\d') THEN 'dropoff_lon'
                    WHEN NOT regexp_full_match(coalesce(tokens[6], ''), '-?\d+') THEN 'speed'
                    WHEN NOT regexp_matches(coalesce(tokens[7], ''), '^-?\d') THEN 'fare'
                    WHEN NOT regexp_matches(coalesce(tokens[8], ''), '^-?\d') THEN 'timestamp'
               END AS bad_field
        FROM (
            SELECT *,
                   CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                        THEN payload END AS fields,
                   json_extract(fields, ['taxi_id', 'pickup_lat', 'pickup_lon', 'dropoff_lat',
                       'dropoff_lon', 'speed', 'fare', 'timestamp'])::VARCHAR[] AS tokens
            FROM ride_messages
        )
    )
),
served_messages AS (
    SELECT *,
           CASE WHEN (fields ->> 'total_amount') IS NULL THEN (fields ->> 'fare')::DOUBLE
                ELSE numbers[1] END AS total_amount,
           numbers[2] AS trip_distance,
           numbers[3] AS passenger_count
    FROM (
        SELECT *,
               [CASE WHEN regexp_full_match(sent, '[ 0-9eE.+-]+')
                          AND isfinite(try_cast(sent AS DOUBLE)) THEN try_cast(sent AS DOUBLE) END
                FOR sent IN (fields ->> ['total_amount', 'trip_distance', 'passenger_count'])
               ] AS numbers
        FROM checked_messages WHERE is_valid
    )
)
