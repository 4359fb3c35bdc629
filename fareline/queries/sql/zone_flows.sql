SELECT zone_id AS from_zone, dolocationid AS to_zone, count(*) AS nb_trips,
       sum(cents) / 100 AS total_revenue_usd,
       count(*) / sum(count(*)) OVER (PARTITION BY zone_id) AS share_of_origin,
       median(epoch(tpep_dropoff_datetime - tpep_pickup_datetime))
           FILTER (tpep_dropoff_datetime > tpep_pickup_datetime) AS median_seconds
FROM reported_trips GROUP BY zone_id, dolocationid
