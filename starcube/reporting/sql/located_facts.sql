SELECT sale_id, region_name, sale_date, average_price, total_volume FROM {{regional_facts}}
