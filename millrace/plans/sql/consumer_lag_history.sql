WITH ends AS (
    SELECT topic, partition_no, created_at,
           max(max(msg_offset)) OVER (PARTITION BY topic, partition_no ORDER BY created_at) + 1 AS end_offset
    FROM topic_log
    GROUP BY topic, partition_no, created_at
)
SELECT commit_seq, group_id, c.topic, c.partition_no, committed_at, end_offset,
       CASE WHEN end_offset < next_offset THEN 0 ELSE end_offset - next_offset END AS offset_lag
FROM offset_commits c
ASOF LEFT JOIN ends e ON e.topic = c.topic AND e.partition_no = c.partition_no AND committed_at >= created_at
WHERE next_offset IS NOT NULL
