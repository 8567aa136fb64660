-- Each record with the first cleaning rule that it breaks.
SELECT *,
       CASE WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}')
                 AND sale_date NOT LIKE '%0000%'
            THEN try_strptime(sale_date, ['%Y-%m-%d', '%m/%d/%Y', '%Y/%m/%d'])::DATE END AS day,
       CASE WHEN malformed THEN 'malformed'
            WHEN numbers[10] = 2015 THEN 'excluded_year'
            WHEN list_count(texts || [row_text, sale_date, type_name, region_name]) < 14
                THEN 'incomplete'
            WHEN day IS NULL THEN 'bad_date'
            WHEN list_count(numbers) < 10 OR sale_year IS NULL THEN 'bad_number'
       END AS reason
FROM {{bound_records}}
