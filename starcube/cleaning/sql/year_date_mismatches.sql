SELECT sale_year, year(day)::INT AS date_year, count(*) AS raw_rows,
       min(day) AS first_date, max(day) AS last_date,
       CASE WHEN sale_year = 2015 THEN 'wrongly_dropped'
            WHEN year(day) = 2015 THEN 'wrongly_kept'
            ELSE 'none' END AS effect
FROM {{dated_raw_rows}}
WHERE sale_year <> year(day)
GROUP BY ALL
