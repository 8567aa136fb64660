WITH RECURSIVE facts AS (
    SELECT total_volume,
           [lpad(sale_year::VARCHAR, 4, '0'), sale_quarter::VARCHAR,
            lpad(sale_month::VARCHAR, 2, '0'), region_name, type_name, sale_date::VARCHAR]
               AS members
    FROM {{regional_facts}} JOIN dim_type USING (type_id)
    WHERE total_volume IS NOT NULL
), cells AS (
    SELECT step_no, members[:step_no] AS path, members[:step_no - 1] AS parent,
           sum(total_volume) AS total_volume
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS step_no FROM facts)
    GROUP BY ALL
), largest AS (
    SELECT *, count(*) OVER (PARTITION BY parent) AS candidates
    FROM cells
    QUALIFY row_number() OVER (PARTITION BY parent ORDER BY total_volume DESC, path) = 1
), picks AS (
    SELECT * FROM largest WHERE step_no = 1
    UNION ALL SELECT largest.* FROM largest JOIN picks ON largest.parent = picks.path
)
SELECT step_no, ['year', 'quarter', 'month', 'region', 'type', 'date'][step_no] AS level_name,
       if(step_no <= 3, ltrim(path[-1], '0'), path[-1]) AS member_name,
       total_volume::DECIMAL(20, 2) AS total_volume, candidates
FROM picks
