WITH steps AS (
    SELECT *,
           lag(msg_offset) OVER (PARTITION BY group_id, topic, partition_no ORDER BY read_at, msg_offset) AS prior,
           count(*) OVER (PARTITION BY group_id, topic, partition_no, msg_offset) AS times
    FROM (SELECT DISTINCT * FROM group_reads)
),
totals AS (
    SELECT group_id, topic, partition_no,
           count(*) AS reads,
           count(DISTINCT msg_offset) AS offsets_read,
           count(DISTINCT msg_offset) FILTER (times > 1) AS redelivered,
           count(*) FILTER (msg_offset < prior) AS backward_steps,
           min(msg_offset) AS lowest,
           max(msg_offset) AS highest
    FROM steps
    GROUP BY ALL
),
missed AS (
    SELECT group_id, topic, partition_no, count(*) AS messages
    FROM totals
    JOIN topic_log USING (topic, partition_no)
    ANTI JOIN group_reads USING (group_id, topic, partition_no, msg_offset)
    WHERE msg_offset BETWEEN lowest AND highest
    GROUP BY ALL
)
SELECT group_id, topic, partition_no, reads, offsets_read, redelivered, backward_steps,
       coalesce(messages, 0) AS skipped
FROM totals LEFT JOIN missed USING (group_id, topic, partition_no)
