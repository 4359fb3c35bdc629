SELECT request_id, month,
       CASE WHEN timed IS NULL THEN 'not_available'
            WHEN turn > 1 THEN 'already_exists' ELSE 'ingested' END AS status,
       CASE WHEN turn = 1 THEN timed END AS rows_written
FROM month_requests
LEFT JOIN (
    SELECT file_month AS month, count(tpep_dropoff_datetime - tpep_pickup_datetime) AS timed
    FROM trips GROUP BY file_month
) USING (month)
