SELECT row_no, try_cast(trunc(COLUMNS('^(total_volume|plu_code_.*|.*_bags)$')) AS BIGINT) AS "\0"
FROM raw_sales
