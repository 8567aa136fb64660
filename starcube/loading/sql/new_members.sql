WITH sightings AS (
    SELECT DISTINCT *, min(batch_id) OVER (PARTITION BY table_name, natural_key) AS first_batch
    FROM {{staged_keys}}
)
SELECT batch_id, table_name, count(*) AS distinct_keys, count(stored_id) AS stored_keys,
       count(*) FILTER (stored_id IS NULL AND batch_id = first_batch) AS new_keys
FROM sightings
GROUP BY ALL
