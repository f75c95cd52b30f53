SELECT topic, partition_no, msg_offset, created_at,
       printf('%s[%d]@%d', topic, partition_no, msg_offset) AS label, hex(msg_key) AS key_hex,
       octet_length(msg_value)::INT AS value_bytes, coalesce(len(headers), 0)::INT AS header_count
FROM topic_log
WHERE topic IN ('orders', 'order_events', 'tasks', 'refunds')
