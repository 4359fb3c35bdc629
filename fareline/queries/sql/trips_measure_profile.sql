SELECT file_month, measure,
       count(*) AS nb_rows,
       count(*) FILTER (value IS NULL) AS nb_null,
       count(*) FILTER (isnan(value)) AS nb_nan,
       count(*) FILTER (value < 0) AS nb_negative,
       count(*) FILTER (value = 0) AS nb_zero,
       min(value) FILTER (NOT isnan(value)) AS min_value,
       max(value) FILTER (NOT isnan(value)) AS max_value,
       avg(round(value * 100)) FILTER (NOT isnan(value)) / 100 AS mean_value
FROM trips UNPIVOT INCLUDE NULLS (
    value FOR measure
    IN (passenger_count, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount)
)
GROUP BY file_month, measure
