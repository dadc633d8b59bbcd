SELECT service_date, location_id, on_time_delivery_rate FROM {{gold_dispatch_daily}}
