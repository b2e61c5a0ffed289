WITH usual AS (
  SELECT meter_id, hour(ts) AS hour_of_day, avg(power) AS usual_power, stddev_samp(power) AS spread
  FROM meter_readings
  GROUP BY ALL
  HAVING count(power) >= 10 AND min(power) < max(power)
), samples AS (
  SELECT *, hour(ts) AS hour_of_day FROM power_samples
  QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY sample_id) = 1
)
SELECT sample_id, meter_id, ts, power, usual_power, (power - usual_power) / spread AS z_score
FROM samples JOIN usual USING (meter_id, hour_of_day)
WHERE abs(z_score) > 4
