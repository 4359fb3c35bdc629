WITH readings AS (
    SELECT * FROM weather
    QUALIFY row_number() OVER (PARTITION BY taken_at ORDER BY position DESC) = 1
),
matched AS (
    SELECT trip.*, taken_at AS latest
    FROM reported_trips AS trip ASOF LEFT JOIN readings ON tpep_pickup_datetime >= taken_at
)
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, fare_amount,
       origin.borough AS pickup_borough, destination.borough AS dropoff_borough,
       taken_at AS weather_time, temperature_2m, precipitation
FROM matched
LEFT JOIN zones AS origin ON origin.locationid = pulocationid
LEFT JOIN zones AS destination ON destination.locationid = dolocationid
LEFT JOIN readings ON taken_at = latest AND tpep_pickup_datetime <= taken_at + INTERVAL 3 HOUR
