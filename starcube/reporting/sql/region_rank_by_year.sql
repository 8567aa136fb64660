WITH years AS (
    SELECT sale_year, region_name, sum(total_volume)::DECIMAL(20, 2) AS total_volume
    FROM {{regional_facts}}
    WHERE total_volume IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY sale_year ORDER BY total_volume DESC)::INT AS volume_rank,
           total_volume::DOUBLE / nullif(sum(total_volume) OVER (PARTITION BY sale_year), 0)
               AS volume_share
    FROM years
)
SELECT this.*, earlier.volume_rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier
    ON earlier.region_name = this.region_name AND earlier.sale_year = this.sale_year - 1
