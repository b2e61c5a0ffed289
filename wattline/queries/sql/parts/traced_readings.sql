SELECT ts, meter_id, power, voltage, energy
FROM meter_readings
WHERE ts >= {{as_of}} - INTERVAL 1 HOUR
QUALIFY dense_rank() OVER (ORDER BY meter_id) <= 5
