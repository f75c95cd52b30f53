WITH id_headers AS (
    SELECT *, [h FOR h IN headers IF h.header_key = 'message-id'] AS found FROM topic_log
),
identified AS (
    SELECT *, try(decode(coalesce(found[-1].header_value, ''::BLOB))) AS message_id
    FROM id_headers
    WHERE len(found) > 0
),
first_copies AS (
    SELECT topic, message_id, partition_no, msg_offset, count(*) OVER (PARTITION BY topic, message_id) AS n
    FROM identified
    QUALIFY row_number() OVER (PARTITION BY topic, message_id ORDER BY partition_no, msg_offset) = 1
)
SELECT outbox_seq, message_id, topic,
       CASE WHEN n IS NULL THEN 'missing' WHEN n = 1 THEN 'delivered' ELSE 'duplicated' END AS status,
       coalesce(n, 0) AS copies, partition_no, msg_offset
FROM (SELECT DISTINCT outbox_seq, message_id, topic FROM producer_outbox)
LEFT JOIN first_copies USING (topic, message_id)
