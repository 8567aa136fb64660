WITH header_fields AS (
    SELECT file_id, unnest(fields) AS name, (generate_subscripts(fields, 1) - 1)::INT AS column_no
    FROM {{split_lines}}
    WHERE is_header
), cells AS (
    SELECT h.*, r.line_no, r.contents[column_no + 1] AS v
    FROM header_fields h
    LEFT JOIN {{extract_records}} r ON r.file_id = h.file_id AND NOT r.malformed
)
SELECT file_id, column_no, if(name = '', 'Unnamed: ' || column_no, name) AS column_name,
       CASE WHEN count(line_no) = 0 THEN 'string'
            WHEN count(*) FILTER (regexp_full_match(v, '-?[0-9]{1,15}')) = count(*) THEN 'bigint'
            WHEN count(*) FILTER (regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')
                                  AND length(translate(v, '-.', '')) <= 15) = count(v) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(line_no) - count(v) AS missing_values
FROM cells
GROUP BY file_id, column_no, name
