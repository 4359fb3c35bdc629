SELECT row_number() OVER (ORDER BY sum(cents) DESC, zone_id)::INT AS position, zone_id,
       coalesce(left(zonename, 25), zone_id::VARCHAR) AS label,
       sum(cents) / 100 AS total_revenue_usd
FROM reported_trips LEFT JOIN zones ON locationid = zone_id
GROUP BY zone_id, zonename QUALIFY position <= 15
