SELECT sale_id, average_price, total_volume,
       (average_price::DECIMAL(20, 2) * total_volume)::DECIMAL(21, 4) AS revenue
FROM fact_sales
