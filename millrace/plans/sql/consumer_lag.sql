WITH positions AS (
    SELECT group_id, topic, partition_no, next_offset AS committed
    FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY group_id, topic, partition_no ORDER BY commit_seq DESC) = 1
),
offered AS (
    SELECT *, committed IS NULL OR msg_offset >= committed AS is_unread
    FROM topic_log
    JOIN (SELECT DISTINCT group_id, topic FROM offset_commits) USING (topic)
    LEFT JOIN positions USING (group_id, topic, partition_no)
)
SELECT group_id, topic, partition_no, committed,
       max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (is_unread) AS lag_messages,
       coalesce(
           sum(coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0)) FILTER (is_unread), 0
       )::BIGINT AS lag_bytes,
       min(created_at) FILTER (is_unread) AS oldest_unread_at
FROM offered
GROUP BY ALL
