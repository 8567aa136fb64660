-- Each raw row with the first cleaning rule that it breaks and the column at fault.
WITH tested AS (
    SELECT *,
           ['row_no', 'sale_date', 'average_price', 'total_volume', 'plu_code_4046',
            'plu_code_4225', 'plu_code_4770', 'total_bags', 'small_bags', 'large_bags',
            'xlarge_bags', 'type_name', 'sale_year', 'region_name'] AS names,
           [total_volume, plu_code_4046, plu_code_4225, plu_code_4770,
            total_bags, small_bags, large_bags, xlarge_bags] AS volumes,
           list_position([row_no IS NULL, sale_date IS NULL]
                         || [v IS NULL OR isnan(v) FOR v IN [average_price] || volumes]
                         || [type_name IS NULL, sale_year IS NULL, region_name IS NULL], true)
               AS first_missing,
           list_position([v >= pow(2, 63) OR v < -pow(2, 63) FOR v IN volumes], true) AS first_huge
    FROM {{dated_raw_rows}}
)
SELECT *,
       CASE WHEN sale_year = 2015 THEN 'excluded_year'
            WHEN first_missing IS NOT NULL THEN 'incomplete'
            WHEN day IS NULL THEN 'bad_date'
            WHEN first_huge IS NOT NULL THEN 'bad_volume' END AS reason,
       CASE reason WHEN 'excluded_year' THEN 'sale_year'
                   WHEN 'incomplete' THEN names[first_missing]
                   WHEN 'bad_date' THEN 'sale_date'
                   WHEN 'bad_volume' THEN names[first_huge + 3] END AS column_name
FROM tested
