WITH totals AS (
  SELECT count(DISTINCT meter_id) AS active_meters, count(power) AS power_count,
         (sum(power::VARCHAR::DECIMAL(24, 9)) * 1000000000)::HUGEINT AS scaled_sum,
         max(power::VARCHAR::DECIMAL(24, 9)) AS peak
  FROM meter_readings
  WHERE ts >= {{as_of}} - INTERVAL 1 HOUR
)
SELECT active_meters,
       sign(scaled_sum) * ((abs(scaled_sum) // (power_count * 5000000) + 1) // 2) / 100 AS avg_power,
       round(peak, 2)::DOUBLE AS peak_power
FROM totals
