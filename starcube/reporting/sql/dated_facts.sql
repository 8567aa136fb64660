SELECT sale_id, sale_date, average_price, total_volume FROM {{calendar_facts}}
