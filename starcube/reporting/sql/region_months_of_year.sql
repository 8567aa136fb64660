SELECT * FROM {{region_months}} WHERE Region = 'Boston' AND "Year" = 2018
