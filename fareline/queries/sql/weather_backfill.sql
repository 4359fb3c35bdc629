SELECT doc_id,
       strftime(loaded_at, '%Y%m%d%H%M%S') AS load_stamp,
       CASE WHEN document IS NULL THEN 'failed' ELSE 'ingested' END AS status,
       CASE WHEN document IS NOT NULL
            THEN coalesce(json_array_length(document, '$.hourly.time'), 0)::BIGINT END AS hours
FROM documents WHERE file_month IS NULL
