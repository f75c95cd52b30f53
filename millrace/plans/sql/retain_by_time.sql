WITH sized AS (
    SELECT *, coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0) AS size FROM topic_log
)
SELECT topic, partition_no, msg_offset, created_at, size AS message_bytes
FROM sized
WHERE epoch_us(created_at) >= (SELECT epoch_us(max(created_at)) FROM topic_log) - 86400000000
