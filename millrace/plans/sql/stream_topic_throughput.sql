WITH sized AS (
    SELECT *, coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0) AS size FROM topic_log
)
SELECT topic, timezone('UTC', date_trunc('hour', timezone('UTC', created_at))) AS window_start,
       count(*) AS messages, sum(size)::BIGINT AS total_bytes, max(size) AS max_bytes,
       count(*) FILTER (coalesce(octet_length(msg_key), 0) = 0) AS keyless,
       count(*) FILTER (msg_value IS NULL) AS delete_markers
FROM sized
GROUP BY ALL
