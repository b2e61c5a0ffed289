SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, avg(power) AS avg_power
FROM meter_readings
WHERE ts >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
GROUP BY ALL
