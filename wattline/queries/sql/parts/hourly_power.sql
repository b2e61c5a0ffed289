SELECT meter_id, time_bucket(INTERVAL 1 HOUR, ts) AS bucket, avg(power) AS avg_power
FROM meter_readings
WHERE power IS NOT NULL
GROUP BY ALL
