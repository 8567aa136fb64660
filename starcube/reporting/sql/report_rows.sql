-- The result lines of the standing report, without titles or line numbers.
SELECT section_no,
       '(' || array_to_string([coalesce(v, 'NULL') FOR v IN shown], ', ') || ')' AS line_text
FROM (
    SELECT 1 AS section_no, [UNPACK(COLUMNS(*)::VARCHAR)] AS shown FROM {{volume_by_quarter}}
    UNION ALL SELECT 2, [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{volume_by_year}}
    UNION ALL SELECT 3, [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{dice_region_year}}
    UNION ALL SELECT 4, [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{dice_region_month}}
    UNION ALL SELECT 5, [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{quarters_of_year}}
    UNION ALL SELECT 6, [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{regions_of_year}}
    UNION ALL SELECT 7, [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{region_months_of_year}}
    UNION ALL SELECT 8, [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{volume_by_year_range}}
    UNION ALL SELECT 9, [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{region_year_slice}}
    UNION ALL SELECT 10, [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{top_regions}}
    UNION ALL SELECT 11, [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{cumulative_volume}}
    UNION ALL SELECT 12, [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{price_vs_adjacent_years}}
)
