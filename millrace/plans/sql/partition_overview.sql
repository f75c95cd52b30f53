WITH sized AS (
    SELECT *, coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0) AS size FROM topic_log
),
spaced AS (
    SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) - 1 AS gap
    FROM sized
),
configured AS (
    SELECT topic, unnest(range(partition_count))::INT AS partition_no FROM topic_configs
)
SELECT topic, partition_no,
       count(msg_offset) AS messages,
       coalesce(sum(size), 0)::BIGINT AS total_bytes,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gaps,
       coalesce(max(gap), 0) AS largest_gap,
       count(msg_offset) / nullif(sum(count(msg_offset)) OVER (PARTITION BY topic), 0) AS topic_share
FROM spaced FULL JOIN configured USING (topic, partition_no)
GROUP BY topic, partition_no
