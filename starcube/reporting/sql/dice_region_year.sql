SELECT * FROM {{region_years}} WHERE Region = 'Boston' AND "Year" = 2017
