SELECT payment_type, count(*) AS nb_events, count(*) / sum(count(*)) OVER () AS share,
       (SELECT count(*) FROM ride_events) AS total_events
FROM ride_events WHERE payment_type IS NOT NULL
GROUP BY payment_type ORDER BY nb_events DESC, payment_type
