-- Each record with its file's header. In `contents`, missing markers are null.
SELECT r.file_id, r.line_no, h.fields AS header, r.fields,
       NOT coalesce(len(r.fields) <= len(h.fields), false) AS malformed,
       [CASE WHEN field NOT IN (
                 '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
                 '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
             ) THEN field END
        FOR field IN r.fields] AS contents
FROM {{split_lines}} r
JOIN {{split_lines}} h ON h.file_id = r.file_id AND h.is_header
WHERE NOT r.is_header
