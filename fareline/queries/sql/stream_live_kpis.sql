SELECT count(*) AS events_count, favg(total_amount) AS avg_amount,
       coalesce(fsum(total_amount), 0) AS sum_amount, favg(trip_distance) AS avg_distance,
       count(*) FILTER (total_amount > 55) AS nb_anomalies, nb_anomalies > 0 AS alert
FROM served_messages
