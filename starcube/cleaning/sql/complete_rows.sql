SELECT *
FROM raw_sales
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(COLUMNS('price|volume|plu_code|bags'))
