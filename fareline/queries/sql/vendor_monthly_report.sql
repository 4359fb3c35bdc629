SELECT month, vendor_pseudo, nb_trips, cents / 100 AS total_revenue_usd,
       cents / sum(cents) OVER (PARTITION BY month) AS revenue_share, avg_tip_usd
FROM (
    SELECT strftime(day, '%Y-%m') AS month, sha256(vendorid::VARCHAR) AS vendor_pseudo,
           count(*) AS nb_trips, sum(cents) AS cents, avg(tip_cents) / 100 AS avg_tip_usd
    FROM reported_trips GROUP BY ALL
)
