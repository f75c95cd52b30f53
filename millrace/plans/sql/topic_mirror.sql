WITH positions AS (
    SELECT group_id, topic, partition_no, next_offset AS committed
    FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY group_id, topic, partition_no ORDER BY commit_seq DESC) = 1
)
SELECT group_id, topic, partition_no, committed AS old_position,
       CASE WHEN committed IS NOT NULL THEN count(*) FILTER (msg_offset < committed) END AS new_position,
       count(msg_offset) AS mirror_end
FROM positions LEFT JOIN topic_log USING (topic, partition_no)
GROUP BY group_id, topic, partition_no, committed
