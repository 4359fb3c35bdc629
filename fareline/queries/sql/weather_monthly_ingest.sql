WITH earliest AS (
    SELECT * FROM documents WHERE document IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_month ORDER BY loaded_at, doc_id) = 1
),
bounded AS (
    SELECT *,
           CASE WHEN regexp_full_match(month, '\d{4}-\d\d')
                THEN try_cast(month || '-01' AS DATE) END AS first_day
    FROM month_requests
)
SELECT request_id, month, first_day, last_day(first_day) AS last_day,
       CASE WHEN earliest.doc_id IS NULL THEN 'failed'
            WHEN turn > 1 THEN 'already_exists' ELSE 'ingested' END AS status,
       CASE WHEN status = 'ingested' THEN earliest.doc_id END AS doc_id,
       CASE WHEN status = 'ingested'
            THEN coalesce(json_array_length(document, '$.hourly.time'), 0)::BIGINT END AS hours
FROM bounded LEFT JOIN earliest ON file_month = month AND first_day IS NOT NULL
