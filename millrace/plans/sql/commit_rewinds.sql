WITH paired AS (
    SELECT *,
           lag(next_offset) OVER (PARTITION BY group_id, topic, partition_no ORDER BY commit_seq) AS previous_offset
    FROM offset_commits
)
SELECT commit_seq, group_id, c.topic, c.partition_no, committed_at, previous_offset, next_offset,
       count(msg_offset) AS messages_again
FROM (SELECT * FROM paired WHERE next_offset < previous_offset) c
LEFT JOIN topic_log m
    ON m.topic = c.topic AND m.partition_no = c.partition_no
    AND msg_offset >= next_offset AND msg_offset < previous_offset
GROUP BY ALL
