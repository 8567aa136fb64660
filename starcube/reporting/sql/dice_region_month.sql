SELECT * FROM {{region_months}} WHERE Region = 'California' AND "Month" = 1
