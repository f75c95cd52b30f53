WITH sized AS (
    SELECT *, coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0) AS size FROM topic_log
),
tails AS (
    SELECT *, sum(size) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset DESC) AS tail
    FROM sized LEFT JOIN topic_configs USING (topic)
)
SELECT topic, partition_no, msg_offset, size AS message_bytes, tail::BIGINT AS tail_bytes
FROM tails
WHERE retention_bytes IS NULL OR tail <= retention_bytes
