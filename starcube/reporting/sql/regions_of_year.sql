SELECT * FROM {{region_years}} WHERE "Year" = 2018
