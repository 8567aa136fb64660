SELECT * FROM {{city_years}} WHERE "Year" = 2018
