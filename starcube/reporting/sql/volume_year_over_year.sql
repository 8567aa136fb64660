WITH months AS (
    SELECT region_name, sale_year, sale_month, sum(total_volume)::DECIMAL(20, 2) AS total_volume
    FROM {{regional_facts}}
    WHERE total_volume IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
       sum(this.total_volume) OVER (
           PARTITION BY this.region_name, this.sale_year ORDER BY this.sale_month
       )::DECIMAL(20, 2) AS year_to_date,
       earlier.total_volume AS previous_volume,
       this.total_volume::DOUBLE / nullif(earlier.total_volume, 0) AS volume_ratio
FROM months this
LEFT JOIN months earlier
    ON earlier.region_name = this.region_name AND earlier.sale_month = this.sale_month
   AND earlier.sale_year = this.sale_year - 1
