SELECT width, meter_id, time_bucket(step, ts) AS bucket,
       avg(power) AS avg_power, max(power) AS max_power, sum(energy) AS total_energy
FROM meter_readings, {{widths}}
GROUP BY ALL
