SELECT sale_date, day, count(*) AS raw_rows FROM {{dated_raw_rows}} GROUP BY ALL
