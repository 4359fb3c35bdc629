SELECT day, year(day)::VARCHAR AS year, month(day)::INT AS month_num,
       ['Jan', 'Fev', 'Mar', 'Avr'][month(day)] AS month_lbl,
       nb_trips, avg_temp, total_precip_mm AS total_precip
FROM daily JOIN weather_days USING (day)
