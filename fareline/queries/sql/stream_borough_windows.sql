SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(earlier) AS window_start,
       pickup_borough AS borough, count(*) AS nb_events, coalesce(fsum(amount), 0) AS sum_amount,
       count(*) FILTER (amount > 55) AS nb_anomalies
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM priced_events)
WHERE event_time IS NOT NULL AND pickup_borough IS NOT NULL
GROUP BY ALL
