SELECT topic, partition_no, count(*) AS archived, count(*) FILTER (is_valid) AS live,
       count(*) FILTER (NOT is_valid) AS rejected, max(msg_offset) AS last_offset
FROM checked_messages GROUP BY ALL
