WITH texts AS (
    SELECT file_id, list(line_text ORDER BY line_no) FILTER (line_text <> '') AS lines
    FROM extract_lines
    GROUP BY file_id
), tallies AS (
    SELECT file_id, count(*) AS records, count(*) FILTER (malformed) AS malformed_records,
           count(*) FILTER (NOT malformed AND len(fields) < len(header)) AS short_records
    FROM {{extract_records}}
    GROUP BY file_id
)
SELECT file_id, coalesce(records, 0) AS records,
       coalesce(malformed_records, 0) AS malformed_records,
       coalesce(short_records, 0) AS short_records, absent_columns, extra_columns,
       nullif(min(file_id) OVER (PARTITION BY lines), file_id) AS copy_of
FROM {{extract_files}} JOIN texts USING (file_id) LEFT JOIN tallies USING (file_id)
