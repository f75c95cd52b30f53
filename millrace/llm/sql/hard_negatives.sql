-- Every hundredth vector scored against all others, then its five best positives and ten negatives for each.
WITH usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS numbers
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id AS id, anchor.label = other.label AS is_alike,
           list_inner_product(anchor.numbers, other.numbers)::BIGINT AS score
    FROM usable anchor JOIN usable other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 100 = 0
), positives AS (
    SELECT anchor_id, id AS positive_id, score AS positive_score
    FROM scored
    WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5
)
SELECT anchor_id, positive_id,
       row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, id)::INT AS rank,
       id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT is_alike AND 100 * score BETWEEN 30 * positive_score AND 90 * positive_score
QUALIFY rank <= 10
