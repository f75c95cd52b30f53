WITH clocks AS (
    SELECT topic, partition_no, msg_offset, created_at,
           max(created_at) OVER (
               PARTITION BY topic, partition_no ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS seen_until
    FROM topic_log
)
SELECT *, (epoch_us(seen_until) - epoch_us(created_at)) // 1000 AS late_ms
FROM clocks
WHERE epoch_us(seen_until) - epoch_us(created_at) > 600000000
