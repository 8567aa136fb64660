WITH outcomes AS (
    SELECT file_id,
           CASE WHEN any_value(absent_columns) > 0 THEN 'bad_header'
                WHEN bool_or(reason = 'malformed') THEN 'malformed'
                WHEN bool_or(reason = 'bad_date') THEN 'bad_date'
                WHEN bool_or(reason = 'bad_number') THEN 'bad_number'
                ELSE 'staged' END AS outcome,
           count(line_no) FILTER (reason IS NULL) AS clean_rows,
           coalesce(sum(trunc(numbers[2])::BIGINT) FILTER (reason IS NULL), 0) AS volume
    FROM {{extract_files}} LEFT JOIN {{screened_records}} USING (file_id)
    GROUP BY file_id
)
SELECT file_id, outcome, if(outcome = 'staged', clean_rows, 0) AS staged_rows,
       if(outcome = 'staged', volume, 0)::BIGINT AS total_volume
FROM outcomes
