WITH sized AS (
    SELECT *, coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0) AS size FROM topic_log
),
middles AS (
    SELECT topic, partition_no, (min(msg_offset)::HUGEINT + max(msg_offset)) // 2 AS middle
    FROM topic_log
    GROUP BY ALL
)
SELECT topic, timezone('UTC', created_at)::DATE AS log_date, count(*) AS messages,
       count(*) FILTER (msg_offset > middle) AS added_by_second, sum(size)::BIGINT AS total_bytes,
       sum(coalesce(len(headers), 0))::BIGINT AS header_count
FROM sized JOIN middles USING (topic, partition_no)
GROUP BY ALL
