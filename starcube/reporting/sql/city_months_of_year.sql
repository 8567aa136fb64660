SELECT * FROM {{city_months}} WHERE City = 'Chicago' AND "Year" = 2018
