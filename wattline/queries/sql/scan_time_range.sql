SELECT layout, meter_id, ts, timezone('Africa/Kigali', ts) AS local_time, power AS power_w,
       energy AS energy_kwh
FROM {{chunked_readings}}
WHERE local_time::DATE = DATE '2024-01-29'
