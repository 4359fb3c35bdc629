SELECT pickup_borough AS borough, count(*) AS nb_events, favg(amount) AS avg_amount
FROM priced_events WHERE pickup_borough IS NOT NULL
GROUP BY borough ORDER BY nb_events DESC, borough
