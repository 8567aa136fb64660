WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
later AS (
    SELECT doc_id, place.start
    FROM (
        SELECT doc_id, unnest(list_transform(
            range(1, len(words) - 11), lambda i: {'start': i, 'words': words[i : i + 12]}
        )) AS place
        FROM split
    )
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY place.words)
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + 13)) AS place FROM later)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept.text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
