SELECT day, zone_id, zonename AS zone_name, borough,
       count(*) AS nb_trips,
       sum(cents) / 100 AS total_revenue_usd,
       round(sum(cents) / count(*)) / 100 AS avg_fare_usd,
       round(sum(round(trip_distance * 100)) / count(*)) / 100 AS avg_distance_km,
       round(sum(round(passenger_count * 100)) / count(*)) / 100 AS avg_passengers,
       round(sum(tip_cents) / count(tip_cents)) / 100 + 0 AS avg_tip_usd
FROM reported_trips LEFT JOIN zones ON locationid = zone_id
GROUP BY ALL
