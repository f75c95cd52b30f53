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
),
waiting AS (
    SELECT *,
           (SELECT epoch_us(max(created_at)) FROM topic_log) - epoch_us(created_at) > retention_ms::HUGEINT * 1000
               AND cleanup_policy = 'delete' AS expired
    FROM offered JOIN topic_configs USING (topic)
    WHERE is_unread
)
SELECT group_id, topic, count(msg_offset) AS unread, count(*) FILTER (expired) AS unread_expired,
       (count(DISTINCT partition_no) FILTER (expired))::INT AS partitions_hit
FROM (SELECT DISTINCT group_id, topic FROM offset_commits SEMI JOIN topic_configs USING (topic))
LEFT JOIN waiting USING (group_id, topic)
GROUP BY ALL
