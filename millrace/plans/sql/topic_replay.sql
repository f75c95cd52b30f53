WITH ranges AS (
    SELECT group_id, topic, partition_no, min(next_offset) AS lowest, max(next_offset) AS highest
    FROM offset_commits
    WHERE committed_at >= TIMESTAMPTZ '2025-03-06 00:00:00+00'
      AND committed_at < TIMESTAMPTZ '2025-03-13 00:00:00+00'
    GROUP BY ALL
)
SELECT group_id, topic, partition_no, msg_offset,
       row_number() OVER (PARTITION BY group_id, topic, partition_no ORDER BY msg_offset) AS replay_no,
       created_at, octet_length(msg_value)::INT AS value_bytes
FROM ranges JOIN topic_log USING (topic, partition_no)
WHERE msg_offset >= lowest AND msg_offset < highest
