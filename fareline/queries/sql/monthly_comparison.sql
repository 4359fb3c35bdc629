SELECT year(day)::VARCHAR AS year, month(day)::INT AS month_num,
       ['Jan', 'Fev', 'Mar'][month(day)] AS month_lbl,
       sum(nb_trips)::BIGINT AS nb_trips, round(sum(total_revenue_usd), 2) AS total_revenue,
       avg(avg_fare_usd) AS avg_fare, avg(avg_distance_km) AS avg_distance
FROM daily WHERE month(day) <= 3 GROUP BY ALL ORDER BY month_num, year
