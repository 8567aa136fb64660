-- The non-empty lines of the extracts with their fields, which are null if the quoting is broken.
SELECT file_id, line_no, line_text,
       line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
            FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')]
       END AS fields
FROM extract_lines
WHERE line_text <> ''
