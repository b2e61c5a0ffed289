SELECT meter_id, ts, tick_no FROM {{expected_slots}}
WHERE NOT is_filled
