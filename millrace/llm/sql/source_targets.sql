-- Per source of source_mix: its words, its target, and the whole words that the mix takes from it.
WITH sources AS (
    SELECT source,
           sum(len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')))::BIGINT AS source_size,
           [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM documents
    GROUP BY source
), levels AS (
    -- The words per unit of weight if all sources that fill up before this one are full.
    SELECT (1.5::DOUBLE * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER earlier, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER earlier, 0)) AS level
    FROM sources
    WINDOW earlier AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), targets AS (
    SELECT source, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target FROM sources
)
SELECT source, source_size, target, floor(target + 0.5)::BIGINT AS taken FROM targets
