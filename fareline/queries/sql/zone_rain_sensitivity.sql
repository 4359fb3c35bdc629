WITH kinds AS (
    SELECT day, kind, count(*) OVER (PARTITION BY kind) AS nb_days
    FROM (
        SELECT day, CASE WHEN total_precip_mm > 5 THEN 'heavy'
                         WHEN total_precip_mm > 0 THEN 'light' ELSE 'dry' END AS kind
        FROM daily JOIN weather_days USING (day)
    )
),
means AS (
    SELECT zone_id,
           coalesce(sum(nb_trips / nb_days) FILTER (kind = 'dry'),
                    (SELECT min(0) FROM kinds WHERE kind = 'dry')) AS dry_mean,
           coalesce(sum(nb_trips / nb_days) FILTER (kind = 'light'),
                    (SELECT min(0) FROM kinds WHERE kind = 'light')) AS light_mean,
           coalesce(sum(nb_trips / nb_days) FILTER (kind = 'heavy'),
                    (SELECT min(0) FROM kinds WHERE kind = 'heavy')) AS heavy_mean
    FROM zone_days JOIN kinds USING (day) GROUP BY zone_id
)
SELECT *, heavy_mean / nullif(dry_mean, 0) AS heavy_lift FROM means
