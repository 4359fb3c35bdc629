SELECT * FROM daily ORDER BY day
