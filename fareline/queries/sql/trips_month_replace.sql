WITH first_rows AS (
    SELECT * FROM trips WHERE tpep_dropoff_datetime - tpep_pickup_datetime IS NOT NULL
),
final_rows AS (
    SELECT * FROM first_rows WHERE file_month NOT IN (SELECT file_month FROM trip_reissues)
    UNION ALL BY NAME
    SELECT * EXCLUDE (congestion_fee) FROM trip_reissues
    WHERE tpep_dropoff_datetime - tpep_pickup_datetime IS NOT NULL
),
removed AS (SELECT * FROM first_rows EXCEPT ALL SELECT * FROM final_rows),
added AS (SELECT * FROM final_rows EXCEPT ALL SELECT * FROM first_rows)
SELECT month AS file_month,
       CASE WHEN month NOT IN (SELECT file_month FROM trip_reissues) THEN 'kept'
            WHEN month IN (SELECT file_month FROM trips) THEN 'replaced' ELSE 'added' END AS action,
       (SELECT count(*) FROM first_rows WHERE file_month = month) AS rows_before,
       (SELECT count(*) FROM final_rows WHERE file_month = month) AS rows_after,
       (SELECT count(*) FROM removed WHERE file_month = month) AS rows_removed,
       (SELECT count(*) FROM added WHERE file_month = month) AS rows_added
FROM (SELECT file_month AS month FROM trips UNION SELECT file_month FROM trip_reissues)
