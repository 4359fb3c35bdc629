SELECT day AS date_id, * EXCLUDE (day, nb_trips, avg_fare_usd, total_revenue_usd) FROM impact
