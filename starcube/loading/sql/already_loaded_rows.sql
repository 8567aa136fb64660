WITH reports AS (
    SELECT sale_date, type_name, region_name, COLUMNS('plu_code'), COLUMNS('_bags'),
           list([average_price, total_volume]) AS measures
    FROM {{flat_facts}}
    GROUP BY ALL
), compared AS (
    SELECT batch_id, total_volume,
           list_contains(measures, [average_price, total_volume]) AS identical
    FROM {{loadable_rows}}
    LEFT JOIN reports USING (sale_date, type_name, region_name, plu_code_4046, plu_code_4225,
                             plu_code_4770, small_bags, large_bags, xlarge_bags)
)
SELECT batch_id, count(*) FILTER (identical) AS identical_rows,
       count(*) FILTER (NOT identical) AS revised_rows,
       count(*) FILTER (identical IS NULL) AS fresh_rows,
       coalesce(sum(total_volume) FILTER (identical), 0)::DECIMAL(20, 2) AS identical_volume
FROM compared
GROUP BY batch_id
