SELECT * FROM {{city_years}} WHERE City = 'New York' AND "Year" = 2017
