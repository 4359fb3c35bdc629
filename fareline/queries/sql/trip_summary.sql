WITH requests AS (
    SELECT request_id,
           coalesce(nullif(date_from, ''), '0001-01-01') AS first_day,
           coalesce(nullif(date_to, ''), '9999-12-31') AS last_day,
           length(first_day) = 10 AND try_cast(first_day AS DATE)::VARCHAR = first_day
           AND length(last_day) = 10 AND try_cast(last_day AS DATE)::VARCHAR = last_day AS is_valid
    FROM summary_requests
),
answers AS (
    SELECT request_id,
           coalesce(sum(nb_trips), 0)::BIGINT AS total_trips,
           round(sum(round(avg_distance_km * 100)) / count(*)) / 100 AS avg_distance_km,
           round(sum(round(avg_fare_usd * 100)) / count(*)) / 100 AS avg_fare_usd,
           coalesce(sum(round(total_revenue_usd * 100)), 0) / 100 AS total_revenue_usd,
           count(day) AS days_count
    FROM requests LEFT JOIN daily ON day::VARCHAR BETWEEN first_day AND last_day
    WHERE is_valid GROUP BY request_id
)
SELECT request_id, CASE WHEN is_valid THEN 'ok' ELSE 'error' END AS status,
       answers.* EXCLUDE (request_id)
FROM requests LEFT JOIN answers USING (request_id)
