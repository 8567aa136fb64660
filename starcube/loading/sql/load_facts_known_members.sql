SELECT batch_id, staged_rows, staged_rows - count(resolved) AS unloadable_rows,
       count(*) FILTER (NOT resolved) AS unresolved_rows,
       count(*) FILTER (resolved) AS appended_rows,
       coalesce(sum(total_volume) FILTER (resolved), 0)::DECIMAL(20, 2) AS appended_volume
FROM (SELECT batch_id, count(*) AS staged_rows FROM staged_sales GROUP BY ALL)
LEFT JOIN {{rows_with_ids}} USING (batch_id)
GROUP BY batch_id, staged_rows
