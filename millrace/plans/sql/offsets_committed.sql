WITH known AS (
    SELECT group_id, topic, partition_no, max(msg_offset) + 1 AS committed, max(read_at) AS last_read_at
    FROM group_reads
    GROUP BY ALL
),
expected AS (
    SELECT group_id, topic, unnest(range(partition_count))::INT AS partition_no
    FROM (SELECT DISTINCT group_id, topic FROM group_reads) JOIN topic_configs USING (topic)
)
SELECT group_id, topic, partition_no, committed, last_read_at
FROM known FULL JOIN expected USING (group_id, topic, partition_no)
