SELECT coalesce(sum(nb_trips), 0)::BIGINT AS total_trips,
       avg(avg_fare_usd) AS avg_fare_usd,
       avg(avg_distance_km) AS avg_distance_km,
       coalesce(round(sum(total_revenue_usd), 2), 0) AS total_revenue_usd
FROM daily WHERE month(day) <= 3
