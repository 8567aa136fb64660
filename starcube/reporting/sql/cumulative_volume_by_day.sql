SELECT *, count(*) AS facts FROM {{cumulative_volume}} GROUP BY ALL
