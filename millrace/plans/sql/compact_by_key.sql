SELECT topic, partition_no, msg_offset, created_at, hex(msg_key) AS key_hex,
       octet_length(msg_value)::INT AS value_bytes, count(*) OVER same_key - 1 AS replaced
FROM topic_log
WHERE msg_key IS NOT NULL
WINDOW same_key AS (PARTITION BY topic, partition_no, msg_key)
QUALIFY msg_offset = max(msg_offset) OVER same_key AND msg_value IS NOT NULL
