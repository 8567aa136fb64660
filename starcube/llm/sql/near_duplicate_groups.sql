WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
entries AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i : i + 2], ' ')
    )) AS shingle
    FROM split
    WHERE len(words) > 0
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM entries
),
links AS (
    SELECT own.doc_id, other.doc_id AS partner
    FROM sized AS own JOIN sized AS other ON own.shingle = other.shingle
    WHERE own.doc_id <> other.doc_id
    GROUP BY own.doc_id, other.doc_id, own.n, other.n
    HAVING 100 * count(*) >= 90 * (own.n + other.n - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = reached.target
)
SELECT
    doc_id,
    (SELECT count(*) FROM entries WHERE entries.doc_id = reached.doc_id) AS n_shingles,
    min(target) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
