-- What the facts hold, new ids aside, after the staged reports are applied to the stored star.
WITH winners AS (
    SELECT sale_date, type_name, region_name, COLUMNS('plu_code'), COLUMNS('_bags'),
           first([average_price, total_volume]
                 ORDER BY batch_id DESC, total_volume DESC, average_price DESC) AS sent
    FROM {{loadable_rows}}
    GROUP BY ALL
)
SELECT sale_id AS stored_sale_id,
       CASE WHEN sale_id IS NULL THEN 'inserted'
            WHEN sent IS NULL OR sent IS NOT DISTINCT FROM [average_price, total_volume]
                THEN 'unchanged'
            ELSE 'updated' END AS outcome,
       sale_date, type_name, region_name, plu_code_4046, plu_code_4225, plu_code_4770,
       small_bags, large_bags, xlarge_bags,
       coalesce(sent[1], average_price) AS average_price,
       coalesce(sent[2], total_volume) AS total_volume
FROM {{flat_facts}}
FULL JOIN winners USING (sale_date, type_name, region_name, plu_code_4046, plu_code_4225,
                         plu_code_4770, small_bags, large_bags, xlarge_bags)
