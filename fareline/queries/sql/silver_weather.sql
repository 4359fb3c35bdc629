SELECT datetime, temperature_2m, precipitation, windspeed_10m, weathercode, day AS date FROM weather
