SELECT level, borough, month, count(*) AS nb_trips, count(DISTINCT zone_id) AS nb_zones,
       sum(cents) / 100 AS total_revenue_usd, sum(cents) / count(*) / 100 AS avg_fare_usd
FROM (
    SELECT zone_id, cents,
           unnest(['borough_month', 'borough', 'month', 'total']) AS level,
           unnest([district, district, 'ALL', 'ALL']) AS borough,
           unnest([pickup_month, 'ALL', pickup_month, 'ALL']) AS month
    FROM (
        SELECT *, coalesce(borough, 'Unknown') AS district, strftime(day, '%Y-%m') AS pickup_month
        FROM reported_trips LEFT JOIN zones ON locationid = zone_id
    )
)
GROUP BY ALL
