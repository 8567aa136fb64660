-- The exact counts that the growth estimate approximates.
SELECT DISTINCT batch_id, count(*) OVER so_far AS facts_so_far,
       count(DISTINCT [plu_code_4046, plu_code_4225, plu_code_4770]) OVER so_far AS product_members,
       count(DISTINCT [small_bags, large_bags, xlarge_bags]) OVER so_far AS bag_members
FROM {{loadable_rows}}
WINDOW so_far AS (ORDER BY batch_id)
