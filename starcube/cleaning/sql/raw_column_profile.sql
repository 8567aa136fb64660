WITH cells AS (
    SELECT column_name, v,
           CASE WHEN column_name NOT IN ('sale_date', 'type_name', 'region_name')
                THEN try_cast(v AS DOUBLE) END AS number,
           v IS NOT NULL AND NOT coalesce(isnan(number), false) AS present
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sales)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) FILTER (present) AS present_values,
       count(*) FILTER (NOT present) AS missing_values,
       count(DISTINCT if(number = 0, '0', v)) FILTER (present) AS distinct_values,
       min(number) FILTER (isfinite(number)) AS min_value,
       max(number) FILTER (isfinite(number)) AS max_value
FROM (SELECT column_name FROM (DESCRIBE raw_sales)) LEFT JOIN cells USING (column_name)
GROUP BY column_name
