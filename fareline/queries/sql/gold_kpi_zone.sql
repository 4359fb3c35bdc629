SELECT zone_id, zonename AS zone_name, borough, service_zone,
       count(*) AS nb_trips,
       round(sum(cents) / count(*)) / 100 AS avg_fare_usd,
       round(sum(round(trip_distance * 100)) / count(*)) / 100 AS avg_distance_km,
       sum(cents) / 100 AS total_revenue_usd
FROM reported_trips LEFT JOIN zones ON locationid = zone_id
GROUP BY ALL ORDER BY nb_trips DESC, zone_id
