SELECT count(*) AS row_count, avg(power) AS avg_power, max(power) AS max_power,
       min(power) AS min_power
FROM meter_readings
