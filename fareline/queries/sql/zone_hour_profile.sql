SELECT zone_id, day_of_week, hour, nb_trips, cents / 100 AS total_revenue_usd,
       nb_trips / sum(nb_trips) OVER (PARTITION BY zone_id) AS share_of_zone,
       row_number() OVER (PARTITION BY zone_id ORDER BY cents DESC, day_of_week, hour) = 1
           AS is_peak
FROM (
    SELECT zone_id, dayofweek(day)::INT + 1 AS day_of_week, hour(tpep_pickup_datetime)::INT AS hour,
           count(*) AS nb_trips, sum(cents) AS cents
    FROM reported_trips GROUP BY ALL
)
