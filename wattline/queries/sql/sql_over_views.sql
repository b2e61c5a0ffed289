SELECT time_bucket(INTERVAL 6 HOUR, ts) AS bucket, count(*) AS reading_count,
       avg(power) AS avg_power, count(DISTINCT (meter_id, date_trunc('hour', ts))) AS meter_hours,
       max(power) AS max_power, sum(energy) AS total_energy
FROM meter_readings
GROUP BY ALL
