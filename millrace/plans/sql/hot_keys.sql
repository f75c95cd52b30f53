WITH sized AS (
    SELECT *, coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0) AS size FROM topic_log
),
loads AS (
    SELECT topic, msg_key, count(*) AS messages, sum(size)::BIGINT AS total_bytes,
           count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
    FROM sized
    GROUP BY topic, msg_key
)
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY messages DESC, msg_key))::INT AS key_rank,
       hex(msg_key) AS key_hex, messages, total_bytes, topic_share
FROM loads
WHERE octet_length(msg_key) > 0
QUALIFY key_rank <= 10
