WITH targets AS (
    SELECT DISTINCT timezone('UTC', date_trunc('day', timezone('UTC', created_at))::TIMESTAMP) AS target_at
    FROM topic_log
),
starts AS (
    SELECT topic, partition_no, target_at, min(msg_offset) FILTER (created_at >= target_at) AS start_offset
    FROM (SELECT *, unnest((SELECT list(target_at) FROM targets)) AS target_at FROM topic_log)
    GROUP BY ALL
)
SELECT topic, partition_no, target_at, start_offset,
       count(*) FILTER (msg_offset >= start_offset) AS replay_messages,
       count(*) FILTER (msg_offset >= start_offset AND created_at < target_at) AS older_messages
FROM starts JOIN topic_log USING (topic, partition_no)
GROUP BY ALL
