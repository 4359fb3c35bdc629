SELECT day,
       row_number() OVER (PARTITION BY day ORDER BY cents DESC, zone_id)::INT AS position,
       zone_id, cents / 100 AS total_revenue_usd, cents / day_cents AS share_of_day, day_rank
FROM zone_days
JOIN (
    SELECT day, sum(cents) AS day_cents,
           row_number() OVER (ORDER BY sum(cents) DESC, day)::INT AS day_rank
    FROM zone_days GROUP BY day
) USING (day)
QUALIFY position <= 15
