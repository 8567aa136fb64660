-- The facts with a known date and region.
SELECT * FROM {{calendar_facts}} JOIN dim_region USING (region_id)
