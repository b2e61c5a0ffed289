SELECT * FROM {{traced_readings}}
ORDER BY ts, meter_id
