SELECT day AS date_id, year(day)::INT AS year, month(day)::INT AS month,
       dayofmonth(day)::INT AS day_of_month, dayofweek(day)::INT + 1 AS day_of_week
FROM daily
