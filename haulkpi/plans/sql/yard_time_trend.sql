SELECT service_date, location_id, avg_time_in_yard_minutes FROM {{gold_plant_ops_daily}}
