-- Each loadable row with the run that loads it, if dates and triples are added before the second
-- run, regions before the third, and types never.
SELECT CASE WHEN resolved THEN 1 WHEN type_id IS NULL THEN NULL
            WHEN region_id IS NOT NULL THEN 2 ELSE 3 END AS run_no,
       sale_date, type_name, region_name, COLUMNS('plu_code'), COLUMNS('_bags'),
       average_price, total_volume
FROM {{rows_with_ids}}
