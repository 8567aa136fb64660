SELECT column_name, label,
       (row_number() OVER (PARTITION BY column_name ORDER BY label) - 1)::INT AS code,
       count(*) AS label_rows
FROM (SELECT type_name, region_name FROM {{complete_rows}} WHERE sale_year <> 2015)
UNPIVOT (label FOR column_name IN (type_name, region_name))
GROUP BY column_name, label
