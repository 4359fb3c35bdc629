SELECT year(day)::VARCHAR AS year,
       CASE WHEN min(x) < max(x) THEN regr_slope(nb_trips, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(nb_trips, x) END AS intercept,
       CASE WHEN min(x) < max(x) THEN regr_r2(nb_trips, x) END AS r2,
       count(*) AS n
FROM daily JOIN (SELECT day, total_precip_mm AS x FROM weather_days) USING (day)
GROUP BY year(day)
