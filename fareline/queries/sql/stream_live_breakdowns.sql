SELECT panel, label, count(*) AS nb_events,
       count(*) / sum(count(*)) OVER (PARTITION BY panel) AS share, favg(amount) AS avg_amount
FROM (
    SELECT amount, unnest(['borough', 'payment', 'amount']) AS panel,
           unnest([pickup_borough, payment_type, bucket::VARCHAR]) AS label
    FROM priced_events
)
WHERE label IS NOT NULL GROUP BY panel, label
