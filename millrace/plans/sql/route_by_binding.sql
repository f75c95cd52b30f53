SELECT queue_name, topic, partition_no, msg_offset, count(*)::INT AS bindings
FROM topic_log JOIN queue_bindings USING (topic)
WHERE NOT is_pattern AND (binding_key IS NULL OR encode(binding_key) = msg_key)
GROUP BY ALL
