WITH asked (level_name, asked_name) AS (
    VALUES ('region', 'boston'), ('region', 'california'), ('region', 'VELMORITH'),
           ('city', 'NEW YORK'), ('city', 'los angeles'), ('city', 'chicago')
)
SELECT level_name, asked_name, year(sale_date)::INT AS sale_year,
       month(sale_date)::INT AS sale_month, count(*) AS facts,
       sum(total_volume)::DECIMAL(20, 2) AS total_volume
FROM {{flat_facts}}
JOIN asked
    ON lower(asked_name) = lower(strip_accents(if(level_name = 'city', city_name, region_name)))
WHERE sale_date IS NOT NULL
GROUP BY ALL
