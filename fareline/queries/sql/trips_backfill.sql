SELECT month,
       CASE WHEN count(file_month) > 0 THEN 'ingested' ELSE 'failed' END AS status,
       count(file_month) AS rows_read,
       count(tpep_dropoff_datetime - tpep_pickup_datetime) AS rows_written
FROM unnest(['2024-01', '2024-02', '2024-03', '2025-01', '2025-02', '2025-03']) AS listed(month)
LEFT JOIN trips ON file_month = month
GROUP BY month
