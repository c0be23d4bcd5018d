"""DuckDB reference SQL that the tests use to validate the corpus queries expressible in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN min(page_id) OVER (PARTITION BY payload_digest) END AS original
    FROM payloads
), linked AS (
    SELECT *, CASE WHEN original IS DISTINCT FROM page_id THEN original END AS refers_to FROM ranked
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS tokens
    FROM (SELECT doc_id, lang, text FROM documents)
), judged AS (
    SELECT part,
        concat(
            if(len(tokens) < 100, 'A', ''),
            if(100 * len(list_distinct(tokens)) < 80 * len(tokens), 'B', ''),
            if(100 * len(regexp_extract_all(content, '[A-Z]')) > 10 * length(content), 'C', ''),
            if(regexp_matches(content, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY content), 'E', '')) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
), kinds AS (
    SELECT *, count(*) AS docs FROM judged GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order, step::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT *, filter_order[step] AS applied, contains(failed, applied) AS fails_here,
        translate(failed, left(filter_order, step - 1), '') <> failed AS is_gone
    FROM kinds, steps
), counted AS (
    SELECT part, filter_order, step, applied,
        sum(if(NOT fails_here AND NOT is_gone, docs, 0))::BIGINT AS kept,
        sum(if(fails_here AND NOT is_gone, docs, 0))::BIGINT AS removed,
        sum(if(fails_here AND is_gone, docs, 0))::BIGINT AS redundant,
        sum(if(failed = applied, docs, 0))::BIGINT AS unique_fails,
        sum(if(fails_here AND NOT is_gone AND is_good, docs, 0))::BIGINT AS good_lost,
        sum(if(fails_here AND NOT is_gone AND is_toxic, docs, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE applied, (sum(removed) OVER (PARTITION BY part, applied))::BIGINT AS shapley FROM counted
"""
