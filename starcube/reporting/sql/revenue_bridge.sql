-- In whole cents and ten-thousandths. A null type stands for the whole region.
WITH cells AS (
    SELECT region_name, year(sale_date)::INT AS sale_year, type_name,
           sum((average_price * 100)::HUGEINT * (total_volume * 100)::HUGEINT) AS revenue,
           sum((total_volume * 100)::HUGEINT) AS volume
    FROM fact_sales
    JOIN dim_date USING (date_id) JOIN dim_region USING (region_id) JOIN dim_type USING (type_id)
    WHERE average_price IS NOT NULL AND total_volume IS NOT NULL
    GROUP BY region_name, sale_year, ROLLUP (type_name)
), repriced AS (
    SELECT now.*, before.revenue AS previous_revenue,
           sign(now.volume) * sign(before.revenue) * sign(before.volume)
               * ((2 * abs(now.volume * before.revenue) + abs(before.volume))
                  // nullif(2 * abs(before.volume), 0)) AS amount
    FROM cells AS now
    LEFT JOIN cells AS before
        ON before.region_name = now.region_name AND before.sale_year = now.sale_year - 1
        AND before.type_name IS NOT DISTINCT FROM now.type_name
), types AS (
    SELECT region_name, sale_year, sum(coalesce(amount, revenue)) AS by_type
    FROM repriced
    WHERE type_name IS NOT NULL
    GROUP BY ALL
), effects AS (
    SELECT region_name, sale_year, previous_revenue, revenue,
           revenue - previous_revenue AS revenue_change,
           revenue - by_type AS price_effect,
           coalesce(amount, by_type) - previous_revenue AS volume_effect,
           by_type - coalesce(amount, by_type) AS mix_effect
    FROM repriced JOIN types USING (region_name, sale_year)
    WHERE type_name IS NULL AND previous_revenue IS NOT NULL
)
SELECT region_name, sale_year,
       (COLUMNS('revenue|effect')::DECIMAL(33, 0) * 0.0001)::DECIMAL(31, 4)
FROM effects
