WITH sized AS (
    SELECT *, coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0) AS size FROM topic_log
),
tails AS (
    SELECT *, sum(size) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset DESC) AS tail
    FROM sized LEFT JOIN topic_configs USING (topic)
),
judged AS (
    SELECT *,
           epoch_us(max(created_at) OVER ()) - epoch_us(created_at) AS age,
           CASE cleanup_policy
               WHEN 'compact' THEN msg_key IS NOT NULL AND msg_value IS NOT NULL
                   AND msg_offset = max(msg_offset) OVER (PARTITION BY topic, partition_no, msg_key)
               WHEN 'delete' THEN coalesce(age <= retention_ms::HUGEINT * 1000, true)
                   AND coalesce(tail <= retention_bytes, true)
               ELSE true
           END AS kept
    FROM tails
)
SELECT topic, partition_no, count(*) AS messages_before, sum(size)::BIGINT AS bytes_before,
       count(*) FILTER (kept) AS messages_after, coalesce(sum(size) FILTER (kept), 0)::BIGINT AS bytes_after,
       min(msg_offset) FILTER (kept) AS first_offset, max(msg_offset) FILTER (kept) AS last_offset
FROM judged
GROUP BY ALL
