-- The columns of language_model_scores that follow from word counts alone. The empty token ends a text.
WITH checked AS (
    SELECT doc_id, text,
           -- CRC-32 of the id's digits, one bit at a time.
           xor(list_reduce(
               flatten(list_transform(string_split(doc_id::VARCHAR, ''), lambda digit: [ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0])),
               lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
               4294967295::BIGINT
           ), 4294967295) % 7 = 2 AS held_out
    FROM documents
), tokens AS (
    SELECT doc_id, held_out,
           unnest(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) || ['']) AS token
    FROM checked
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen + 1), 0) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
