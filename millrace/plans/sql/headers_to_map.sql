WITH entries AS (
    SELECT topic, partition_no, msg_offset, unnest(headers) AS entry, generate_subscripts(headers, 1) AS place
    FROM topic_log
)
SELECT topic, partition_no, msg_offset, entry.header_key AS header_key,
       try(decode(coalesce(entry.header_value, ''::BLOB))) AS header_text,
       (count(*) OVER same_name)::INT AS occurrences
FROM entries
WHERE entry.header_key IS NOT NULL
WINDOW same_name AS (PARTITION BY topic, partition_no, msg_offset, entry.header_key)
QUALIFY place = max(place) OVER same_name
