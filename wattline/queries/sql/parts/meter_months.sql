SELECT meter_id, date_trunc('month', ts) AS month_start, sum(energy) AS total_energy
FROM meter_readings
GROUP BY ALL
