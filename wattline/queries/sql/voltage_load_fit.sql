WITH points AS (
  SELECT meter_id, power / 1000 AS kw, voltage
  FROM meter_readings
  WHERE power IS NOT NULL AND voltage > 0
), lines AS (
  SELECT meter_id, count(*) AS point_count, regr_slope(voltage, kw) AS volts_per_kw,
         regr_intercept(voltage, kw) AS no_load_voltage
  FROM points
  GROUP BY meter_id
  HAVING point_count >= 30 AND min(kw) < max(kw) AND min(voltage) < max(voltage)
)
SELECT meter_id, point_count, volts_per_kw, no_load_voltage,
       sqrt(avg(pow(voltage - no_load_voltage - volts_per_kw * kw, 2))) AS residual_rms
FROM points JOIN lines USING (meter_id)
GROUP BY ALL
