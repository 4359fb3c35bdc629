WITH final_trips AS (
    SELECT DISTINCT * EXCLUDE (file_month)
    FROM (
        SELECT * FROM trips WHERE file_month NOT IN (SELECT file_month FROM trip_reissues)
        UNION ALL BY NAME
        SELECT * FROM trip_reissues
    )
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      AND fare_amount > 0 AND fare_amount < 500
      AND trip_distance > 0 AND trip_distance < 200
      AND passenger_count > 0 AND passenger_count <= 8
), final_days AS (
    SELECT tpep_pickup_datetime::DATE AS day, count(*) AS nb_trips,
           sum(round(fare_amount * 100)) / 100 AS total_revenue_usd,
           count(DISTINCT pulocationid) AS nb_zones
    FROM final_trips GROUP BY ALL
)
SELECT day, coalesce(earlier, 0) AS silver_before, coalesce(later, 0) AS silver_after,
       nb_trips, total_revenue_usd, nb_zones
FROM (SELECT day, count(*) AS earlier FROM clean_trips GROUP BY day)
FULL JOIN (SELECT day, nb_trips AS later FROM final_days) USING (day)
LEFT JOIN (FROM final_days WHERE day BETWEEN DATE '2024-01-01' AND DATE '2025-03-31') USING (day)
