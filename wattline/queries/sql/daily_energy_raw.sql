SELECT date_trunc('day', timezone('Africa/Kigali', ts))::TIMESTAMP AS day_start,
       sum(energy) AS total_energy
FROM meter_readings
WHERE ts >= {{as_of}} - INTERVAL 7 DAY
GROUP BY ALL
ORDER BY day_start
