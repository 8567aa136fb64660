SELECT type_name, sale_year, sale_quarter, sum(b.small_bags)::BIGINT AS small_bags,
       sum(b.large_bags)::BIGINT AS large_bags, sum(b.xlarge_bags)::BIGINT AS xlarge_bags,
       sum(f.total_volume)::DECIMAL(20, 2) AS total_volume,
       sum(b.small_bags + b.large_bags + b.xlarge_bags)::DOUBLE / nullif(sum(f.total_volume), 0)
           AS bagged_share,
       count(*) FILTER ([b.small_bags, b.large_bags, b.xlarge_bags] = [0, 0, 0]) AS bagless_facts
FROM {{calendar_facts}} f JOIN dim_type USING (type_id) JOIN dim_bags b USING (bags_id)
WHERE f.total_volume IS NOT NULL
GROUP BY ALL
