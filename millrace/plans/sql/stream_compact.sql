SELECT topic, partition_no, hex(msg_key) AS key_hex, msg_offset, msg_value IS NULL AS deleted,
       hex(msg_value) AS value_hex, count(*) OVER same_key AS updates
FROM topic_log JOIN topic_configs USING (topic)
WHERE cleanup_policy = 'compact' AND msg_key IS NOT NULL
WINDOW same_key AS (PARTITION BY topic, partition_no, msg_key)
QUALIFY msg_offset = max(msg_offset) OVER same_key
