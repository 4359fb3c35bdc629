SELECT bucket,
       CASE WHEN bucket > 0 THEN bucket * 5 END::DOUBLE AS bin_low,
       CASE WHEN bucket < 16 THEN bucket * 5 + 5 END::DOUBLE AS bin_high,
       count(*) AS nb_events
FROM priced_events WHERE amount IS NOT NULL GROUP BY bucket
