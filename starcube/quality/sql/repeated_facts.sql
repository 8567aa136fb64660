SELECT sale_id, min(sale_id) OVER equal AS first_sale_id, count(*) OVER equal AS copies,
       total_volume
FROM fact_sales
WINDOW equal AS (
    PARTITION BY date_id, product_id, type_id, region_id, bags_id, city_id,
                 average_price, total_volume
)
QUALIFY sale_id > first_sale_id
