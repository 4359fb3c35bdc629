SELECT zone_id, count(*) AS nb_trips, round(sum(cents) / count(*)) / 100 AS avg_fare_usd,
       sum(cents) / 100 AS total_revenue_usd
FROM reported_trips GROUP BY zone_id
