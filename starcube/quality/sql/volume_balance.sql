SELECT sale_id, total_volume, plu_code_4046 + plu_code_4225 + plu_code_4770 AS loose_volume,
       small_bags + large_bags + xlarge_bags AS bagged_volume,
       (total_volume - loose_volume - bagged_volume)::DECIMAL(20, 2) AS difference
FROM {{flat_facts}}
WHERE abs(difference) >= 6
