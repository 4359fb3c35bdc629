SELECT day,
       (SELECT count(DISTINCT doc_id) FROM complete_hours WHERE day = calendar.day) AS nb_docs,
       min(doc_id) AS doc_id,
       count(doc_id) AS nb_hours,
       24 - count(DISTINCT hour(taken_at)) AS missing_hours
FROM (
    SELECT unnest(range(DATE '2024-01-01', DATE '2025-04-01', INTERVAL 1 DAY))::DATE AS day
) AS calendar
LEFT JOIN weather USING (day)
GROUP BY day
