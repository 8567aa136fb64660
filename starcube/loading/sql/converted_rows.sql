-- The staged rows in the star's types. A field that does not fit is null.
SELECT batch_id, staged_at, city_name,
       CASE WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d') AND sale_date NOT LIKE '0000%'
            THEN try_cast(sale_date AS DATE) END AS sale_date,
       CASE WHEN length(type_encoded) BETWEEN 1 AND 20 THEN type_encoded END AS type_encoded,
       CASE WHEN length(region_name) BETWEEN 1 AND 50 THEN region_name END AS region_name,
       try_cast(regexp_extract(COLUMNS('^(plu_code_.*|small_bags|x?large_bags)$'),
                               '^-?[0-9]{1,15}$') AS INT)::BIGINT AS "\0",
       CASE WHEN regexp_full_match(average_price, '-?[0-9]+(\.[0-9]+)?')
                 AND length(translate(average_price, '-.', '')) <= 15
                 AND abs(try_cast(average_price AS DECIMAL(38, 15))) < 99999999.995
            THEN try_cast(average_price AS DECIMAL(10, 2)) END AS average_price,
       CASE WHEN regexp_full_match(total_volume, '-?[0-9]+(\.[0-9]+)?')
                 AND length(translate(total_volume, '-.', '')) <= 15
                 AND abs(try_cast(total_volume AS DECIMAL(38, 15))) < 99999999.995
            THEN try_cast(total_volume AS DECIMAL(10, 2)) END AS total_volume
FROM staged_sales
