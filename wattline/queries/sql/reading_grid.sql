SELECT meter_id, ts, tick_no FROM {{expected_readings}}
