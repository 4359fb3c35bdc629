SELECT unnest(['kpi_daily', 'dm_weather_impact', 'kpi_zone', 'dm_performance', 'api_exports'])
           AS table_name,
       unnest([days, days, zones, pairs, pairs]) AS row_count,
       total_trips,
       unnest([revenue, revenue, revenue, revenue, NULL]) AS total_revenue_usd
FROM (
    SELECT count(DISTINCT day) AS days, count(DISTINCT zone_id) AS zones, count(*) AS pairs,
           coalesce(sum(nb_trips), 0)::BIGINT AS total_trips,
           coalesce(sum(cents), 0) / 100 AS revenue
    FROM zone_days
)
