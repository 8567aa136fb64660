-- The raw rows that pass cleaning, with their type not yet encoded.
SELECT day AS sale_date, average_price,
       trunc(COLUMNS('^(total_volume|plu_code_.*|.*_bags)$'))::BIGINT AS "\0",
       sale_year, region_name, type_name
FROM {{screened_raw_rows}}
WHERE reason IS NULL
