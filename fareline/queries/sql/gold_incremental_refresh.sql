WITH new_trips AS (
    SELECT * EXCLUDE (file_month) FROM trips
    WHERE file_month NOT IN (SELECT file_month FROM trip_reissues)
    UNION BY NAME
    SELECT * EXCLUDE (file_month, congestion_fee) FROM trip_reissues
),
fresh AS (
    SELECT tpep_pickup_datetime::DATE AS day, pulocationid AS zone_id,
           count(*) AS nb_trips, sum(round(fare_amount * 100)) AS cents
    FROM new_trips
    WHERE tpep_pickup_datetime::DATE BETWEEN DATE '2024-01-01' AND DATE '2025-03-31'
      AND tpep_dropoff_datetime IS NOT NULL
      AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      AND fare_amount > 0 AND fare_amount < 500
      AND trip_distance > 0 AND trip_distance < 200
      AND passenger_count > 0 AND passenger_count <= 8
    GROUP BY ALL
)
SELECT day, zone_id,
       CASE WHEN stale.nb_trips IS NULL THEN 'insert'
            WHEN fresh.nb_trips IS NULL THEN 'delete' ELSE 'update' END AS action,
       stale.nb_trips AS old_trips, fresh.nb_trips AS new_trips,
       stale.cents / 100 AS old_revenue_usd, fresh.cents / 100 AS new_revenue_usd
FROM zone_days AS stale FULL JOIN fresh USING (day, zone_id)
WHERE stale.nb_trips IS DISTINCT FROM fresh.nb_trips OR stale.cents <> fresh.cents
