SELECT 'dim_' || dimension AS table_name, member_id
FROM {{all_members}} ANTI JOIN {{member_uses}} USING (dimension, member_id)
