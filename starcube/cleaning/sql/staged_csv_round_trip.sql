SELECT coalesce(COLUMNS(* EXCLUDE (batch_id, staged_at, city_name)), '')
FROM staged_sales
