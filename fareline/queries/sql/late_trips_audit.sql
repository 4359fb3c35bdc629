SELECT file_month, pickup_month, nb_rows,
       CASE WHEN regexp_full_match(file_month, '\d{4}-\d\d')
            THEN date_diff('month', first_day, try_cast(file_month || '-01' AS DATE))::INT
       END AS months_late,
       nb_rows / sum(nb_rows) OVER (PARTITION BY file_month) AS share_of_file,
       pickup_month BETWEEN '2024-01' AND '2025-03' AS in_window
FROM (
    SELECT file_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
           min(tpep_pickup_datetime)::DATE AS first_day, count(*) AS nb_rows
    FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL
)
