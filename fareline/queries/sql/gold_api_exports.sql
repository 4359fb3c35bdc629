SELECT day, zone_id, zonename AS zone_name, borough, nb_trips,
       round(cents / nb_trips) / 100 AS avg_fare_usd
FROM zone_days LEFT JOIN zones ON locationid = zone_id
