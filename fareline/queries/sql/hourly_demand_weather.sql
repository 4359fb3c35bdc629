SELECT hour(slot)::INT AS hour, wet, count(DISTINCT slot) AS nb_hours, count(cents) AS nb_trips,
       count(cents) / count(DISTINCT slot) AS trips_per_hour, avg(cents) / 100 AS avg_fare_usd
FROM (
    SELECT date_trunc('hour', taken_at) AS slot, max(precipitation) > 0 AS wet
    FROM weather WHERE day BETWEEN DATE '2024-01-01' AND DATE '2025-03-31' GROUP BY slot
)
LEFT JOIN reported_trips ON date_trunc('hour', tpep_pickup_datetime) = slot
GROUP BY ALL
