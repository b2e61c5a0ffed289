SELECT meter_id, max(ts) AS last_ts, arg_max(power, ts) AS power, arg_max(voltage, ts) AS voltage,
       arg_max(energy, ts) AS energy
FROM {{traced_readings}}
GROUP BY meter_id
