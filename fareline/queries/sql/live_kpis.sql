SELECT count(*) AS events_count, favg(amount) AS avg_amount,
       coalesce(fsum(amount), 0) AS sum_amount, favg(distance) AS avg_distance,
       count(*) FILTER (amount > 55) AS nb_anomalies, nb_anomalies > 0 AS alert
FROM priced_events
