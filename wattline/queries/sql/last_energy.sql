SELECT meter_id, max(ts) AS last_ts, arg_max_null(energy, ts) AS energy
FROM meter_readings
GROUP BY meter_id
