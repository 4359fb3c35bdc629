SELECT unnest(['dim_date', 'dim_weather', 'fact_trips', 'dm_weather_impact', 'dim_zone',
               'dm_performance']) AS table_name,
       unnest([5, 8, 6, 8, 4, 8]) AS column_count,
       unnest([days, days, days, days, zones, pairs]) AS row_count,
       unnest([NULL, NULL, trips, trips, trips, trips]) AS total_trips,
       unnest([NULL, NULL, revenue, revenue, revenue, revenue]) AS total_revenue_usd
FROM (
    SELECT count(DISTINCT day) AS days, count(DISTINCT zone_id) AS zones, count(*) AS pairs,
           coalesce(sum(nb_trips), 0)::BIGINT AS trips, coalesce(sum(cents), 0) / 100 AS revenue
    FROM zone_days
)
