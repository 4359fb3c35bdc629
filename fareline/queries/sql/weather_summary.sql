SELECT round(sum(round(temperature_2m * 100)) / count(*)) / 100 + 0 AS avg_temperature_c,
       min(temperature_2m) AS min_temperature_c,
       max(temperature_2m) AS max_temperature_c,
       coalesce(sum(round(precipitation * 100)), 0) / 100 AS total_precipitation_mm,
       count(*) AS records_count
FROM weather
