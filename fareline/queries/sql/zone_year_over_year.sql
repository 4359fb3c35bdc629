SELECT *, revenue_2025 / nullif(revenue_2024, 0) AS revenue_ratio
FROM (
    SELECT zone_id, month(day)::INT AS month_num, zonename AS zone_name,
           count(*) FILTER (year(day) = 2024) AS trips_2024,
           count(*) FILTER (year(day) = 2025) AS trips_2025,
           coalesce(sum(cents) FILTER (year(day) = 2024), 0) / 100 AS revenue_2024,
           coalesce(sum(cents) FILTER (year(day) = 2025), 0) / 100 AS revenue_2025
    FROM reported_trips LEFT JOIN zones ON locationid = zone_id
    WHERE month(day) <= 3 GROUP BY ALL
)
