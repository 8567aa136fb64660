SELECT batch_id, staged_rows, staged_rows - coalesce(loadable, 0) AS bad_rows,
       bad_rows = 0 AS accepted, if(accepted, loadable, 0) AS facts,
       if(accepted, volume, 0)::DECIMAL(20, 2) AS total_volume
FROM (SELECT batch_id, count(*) AS staged_rows FROM staged_sales GROUP BY ALL)
LEFT JOIN (
    SELECT batch_id, count(*) AS loadable, sum(total_volume) AS volume
    FROM {{loadable_rows}}
    GROUP BY ALL
) USING (batch_id)
