WITH outcomes AS (
    SELECT file_month,
           CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
                     OR pulocationid IS NULL OR dolocationid IS NULL THEN 'missing'
                WHEN (fare_amount > 0 AND fare_amount < 500) IS NOT TRUE THEN 'fare'
                WHEN (trip_distance > 0 AND trip_distance < 200) IS NOT TRUE THEN 'distance'
                WHEN (passenger_count > 0 AND passenger_count <= 8) IS NOT TRUE THEN 'passengers'
                WHEN row_number() OVER copies > 1 THEN 'copy'
                ELSE 'kept' END AS outcome
    FROM trips
    WINDOW copies AS (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
            trip_distance, store_and_fwd_flag, pulocationid, dolocationid, payment_type,
            fare_amount, tip_amount, tolls_amount, total_amount
        ORDER BY file_month
    )
)
SELECT file_month,
       count(*) AS raw_rows,
       count(*) FILTER (outcome = 'missing') AS missing_required,
       count(*) FILTER (outcome = 'fare') AS bad_fare,
       count(*) FILTER (outcome = 'distance') AS bad_distance,
       count(*) FILTER (outcome = 'passengers') AS bad_passengers,
       count(*) FILTER (outcome = 'copy') AS duplicates,
       count(*) FILTER (outcome = 'kept') AS kept
FROM outcomes GROUP BY file_month
