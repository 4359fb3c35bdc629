SELECT * EXCLUDE (loaded_at, taken_at, day), day AS date FROM complete_hours
