WITH months AS (
    SELECT strftime(day, '%Y-%m') AS month, sum(cents) AS cents, count(*) AS trips
    FROM reported_trips WHERE month(day) <= 3 GROUP BY ALL
), revenues AS (
    SELECT 'month_revenue' AS panel, month AS item, cents FROM months
    UNION ALL
    SELECT 'season_revenue', 'all', sum(cents) FROM months HAVING count(*) > 0
)
SELECT panel, item, cents / 1e8 AS value,
       printf('$%.1fM', ((cents + 5000000) // 10000000) / 10) AS label
FROM revenues
UNION ALL
SELECT 'month_trips', month, trips / 1e6, printf('%.2fM', (trips // 10000) / 100) FROM months
UNION ALL
(SELECT 'zone_revenue', zone_id::VARCHAR, sum(cents) / 1e5, NULL
 FROM reported_trips GROUP BY zone_id ORDER BY sum(cents) DESC, zone_id LIMIT 15)
