SELECT * FROM {{volume_by_year}} WHERE "Year" BETWEEN 2016 AND 2018
