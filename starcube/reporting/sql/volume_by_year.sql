SELECT "Year", sum(TotalVolume)::DECIMAL(20, 2) AS TotalVolume
FROM {{volume_by_quarter}}
GROUP BY ALL
