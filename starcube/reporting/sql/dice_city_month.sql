SELECT * FROM {{city_months}} WHERE City = 'Los Angeles' AND "Month" = 1
