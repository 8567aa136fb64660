WITH unseen AS (
    SELECT type_name, row_number() OVER (ORDER BY type_name) + 1 AS code
    FROM raw_sales
    WHERE type_name NOT IN ('conventional', 'organic')
    GROUP BY type_name
)
SELECT row_no, sale_date, region_name, type_name,
       (CASE type_name WHEN 'conventional' THEN 0 WHEN 'organic' THEN 1 ELSE code END)::INT
           AS type_encoded,
       code IS NOT NULL AS is_new
FROM raw_sales LEFT JOIN unseen USING (type_name)
