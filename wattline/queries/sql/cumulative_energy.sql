WITH steps AS (
  SELECT meter_id, ts,
         power / 1000 * (epoch_us(ts) - epoch_us(lag(ts) OVER history)) / 3.6e9 AS kwh
  FROM meter_readings
  WINDOW history AS (PARTITION BY meter_id ORDER BY ts)
)
SELECT meter_id, ts,
       coalesce(baseline_energy, 0) + sum(coalesce(kwh, 0)) OVER (PARTITION BY meter_id ORDER BY ts)
         AS energy,
       round(energy, 4) AS energy_rounded
FROM steps LEFT JOIN meters USING (meter_id)
