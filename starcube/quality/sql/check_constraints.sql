WITH dimensions (dimension, max_length) AS (
    VALUES ('date', NULL), ('product', NULL), ('bags', NULL),
           ('type', 20), ('region', 50), ('city', 50)
), members AS (
    SELECT *, count(*) OVER (PARTITION BY dimension, member_id) AS same_id,
           count(*) OVER (PARTITION BY dimension, natural_key) AS same_key
    FROM {{all_members}}
), dimension_rules AS (
    SELECT 'dim_' || dimension AS table_name,
           count(same_id) FILTER (member_id IS NULL OR same_id > 1) AS primary_key,
           count(same_id) FILTER (natural_key IS NULL) AS not_null,
           count(natural_key) FILTER (same_key > 1) AS "unique",
           if(max_length IS NULL, NULL, count(*) FILTER (length(natural_key) > max_length))
               AS length
    FROM dimensions LEFT JOIN members USING (dimension)
    GROUP BY dimension, max_length
), dangling AS (
    FROM {{member_uses}} ANTI JOIN members USING (dimension, member_id)
)
SELECT table_name, rule_name, violations
FROM dimension_rules UNPIVOT (violations FOR rule_name IN (primary_key, not_null, "unique", length))
UNION ALL
SELECT 'fact_sales', 'fk_' || dimension || '_id', count(member_id)
FROM dimensions LEFT JOIN dangling USING (dimension)
GROUP BY dimension
UNION ALL
SELECT 'fact_sales', 'primary_key', count(*)
FROM (FROM fact_sales QUALIFY sale_id IS NULL OR count(*) OVER (PARTITION BY sale_id) > 1)
