SELECT zone_id, today.day, today.cents / 100 AS revenue_usd,
       sum(past.cents) FILTER (past.day > today.day - 7) / 100 AS revenue_7d,
       sum(past.nb_trips) FILTER (past.day > today.day - 7)::BIGINT AS trips_7d,
       sum(past.cents) FILTER (past.day = today.day - 7) / 100 AS revenue_week_before,
       sum(past.cents) / 100 AS revenue_to_date
FROM zone_days AS today JOIN zone_days AS past USING (zone_id)
WHERE past.day <= today.day
GROUP BY ALL
