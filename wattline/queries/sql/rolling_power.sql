SELECT meter_id, ts, count(power) OVER last_hour AS power_count,
       avg(power) OVER last_hour AS avg_power, max(power) OVER last_hour AS peak_power
FROM meter_readings
WINDOW last_hour AS (
  PARTITION BY meter_id ORDER BY epoch_us(ts) RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW
)
