-- Every file, with the number of columns that its header lacks and that it has in excess.
WITH expected AS (
    SELECT ['', 'Date', 'AveragePrice', 'Total Volume', '4046', '4225', '4770', 'Total Bags',
            'Small Bags', 'Large Bags', 'XLarge Bags', 'type', 'year', 'region'] AS names
)
SELECT f.file_id,
       14 - len([name FOR name IN names IF list_contains(h.fields, name)])::INT AS absent_columns,
       coalesce(len([name FOR name IN h.fields IF NOT list_contains(names, name)]), 0)::INT
           AS extra_columns
FROM (SELECT DISTINCT file_id, (FROM expected) AS names FROM extract_lines) f
LEFT JOIN {{split_lines}} h ON h.file_id = f.file_id AND h.is_header
