WITH id_headers AS (
    SELECT *, [h FOR h IN headers IF h.header_key = 'message-id'] AS found FROM topic_log
),
identified AS (
    SELECT *, try(decode(coalesce(found[-1].header_value, ''::BLOB))) AS message_id
    FROM id_headers
    WHERE len(found) > 0
),
sized AS (
    SELECT *, coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0) AS size FROM identified
)
SELECT topic, message_id,
       count(*) AS copies,
       count(DISTINCT partition_no)::INT AS partitions_used,
       count(DISTINCT coalesce(hex(msg_key), '-') || '/' || coalesce(hex(msg_value), '-')) = 1 AS same_content,
       (sum(size) - max(size))::BIGINT AS extra_bytes
FROM sized
WHERE message_id <> ''
GROUP BY topic, message_id
HAVING count(*) > 1
