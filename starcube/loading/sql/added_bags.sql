SELECT value_1 AS small_bags, value_2 AS large_bags, value_3 AS xlarge_bags
FROM {{merged_triples}}
WHERE table_name = 'dim_bags' AND stored_id IS NULL
