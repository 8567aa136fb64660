-- The facts with a known date, with its calendar levels.
SELECT *, year(sale_date)::INT AS sale_year, quarter(sale_date)::INT AS sale_quarter,
       month(sale_date)::INT AS sale_month
FROM fact_sales JOIN dim_date USING (date_id)
