WITH records AS (
    SELECT [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                        ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
           ] AS fields
    FROM zone_lines WHERE line_no > (SELECT min(line_no) FROM zone_lines)
)
SELECT try_cast(fields[1] AS BIGINT) AS zone_id,
       fields[2] AS borough, fields[3] AS zone_name, fields[4] AS service_zone
FROM records
WHERE len(fields) = 4 AND regexp_full_match(fields[1], '[+-]?\d+')
QUALIFY count(*) OVER (PARTITION BY zone_id) = 1
