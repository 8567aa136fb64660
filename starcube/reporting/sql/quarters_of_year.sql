SELECT * FROM {{volume_by_quarter}} WHERE "Year" = 2018
