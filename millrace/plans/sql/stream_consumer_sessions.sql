WITH pauses AS (
    SELECT *,
           epoch_us(read_at)
               - epoch_us(lag(read_at) OVER (PARTITION BY group_id, topic, partition_no ORDER BY read_at)) AS pause
    FROM group_reads
),
sessions AS (
    SELECT *,
           count(*) FILTER (pause > 1800000000)
               OVER (PARTITION BY group_id, topic, partition_no ORDER BY read_at) AS session_no
    FROM pauses
)
SELECT group_id, topic, partition_no, min(read_at) AS session_start, max(read_at) AS session_end,
       count(*) AS trace_rows, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
FROM sessions
GROUP BY group_id, topic, partition_no, session_no
