SELECT zone_id AS from_zone, dolocationid AS to_zone, count(*) AS est_trips,
       sum(count(*)) OVER ()::BIGINT AS total_trips
FROM reported_trips GROUP BY zone_id, dolocationid
QUALIFY est_trips * 500 >= total_trips
