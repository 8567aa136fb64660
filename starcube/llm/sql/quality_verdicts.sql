WITH split AS (
    SELECT
        doc_id,
        nullif(lower(source), '') AS host,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        list_filter(
            string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
),
repeats AS (
    SELECT doc_id, place.start
    FROM (
        SELECT doc_id, unnest(list_transform(
            range(1, len(words) - 6), lambda i: {'start': i, 'words': words[i : i + 7]}
        )) AS place
        FROM split
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, place.words) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS word FROM repeats)
    GROUP BY doc_id
),
measured AS (
    SELECT
        doc_id,
        host,
        len(words) AS n_words,
        CAST(coalesce(list_sum(list_transform(words, lambda word: length(word))), 0) AS BIGINT)
            AS word_chars,
        n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.n, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        base_failed OR 100 * n_symbols > 10 * n_words OR 100 * n_dup_lines > 30 * len(lines)
            OR word_chars NOT BETWEEN 3 * n_words AND 12 * n_words AS failed
    FROM split LEFT JOIN covered USING (doc_id)
),
hosts AS (
    SELECT host, count(*) AS n_docs, count(*) FILTER (failed) AS n_failed
    FROM measured
    WHERE host IS NOT NULL
    GROUP BY host
),
moments AS (
    SELECT
        avg(n_failed / n_docs) AS mean,
        avg(1 / n_docs) AS chance,
        var_samp(n_failed / n_docs) - mean * (1 - mean) * chance AS between_hosts,
        CASE
            WHEN between_hosts > 0
            THEN least(greatest(mean * (1 - mean) * (1 - chance) / between_hosts - 1, 2), 10000)
            ELSE 10000
        END AS strength
    FROM hosts
),
rates AS (
    SELECT host, (n_failed + mean * strength) / (n_docs + strength) AS host_failure_rate
    FROM hosts, moments
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept,
    host, host_failure_rate
FROM measured LEFT JOIN rates USING (host)
