-- The raw rows with the day that their date text stands for, if any.
SELECT *,
       CASE WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}')
                 AND sale_date NOT LIKE '%0000%'
            THEN try_strptime(sale_date, ['%Y-%m-%d', '%m/%d/%Y', '%Y/%m/%d'])::DATE END AS day
FROM raw_sales
