WITH samples AS (
  SELECT * FROM power_samples
  QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY sample_id) = 1
), steps AS (
  SELECT *,
         greatest(lag(ts) OVER (PARTITION BY meter_id ORDER BY ts),
                  TIMESTAMPTZ '2024-01-30 13:00:00+00') AS since,
         coalesce(power, 0) / 1000 * greatest(epoch_us(ts) - epoch_us(since), 0) / 3.6e9 AS kwh,
         (power::VARCHAR::DECIMAL(24, 9) * 1000000000)::HUGEINT AS watts,
         nullif((voltage::VARCHAR::DECIMAL(24, 9) * 1000000000)::HUGEINT, 0) AS volts
  FROM samples
)
SELECT 'energy/meters/' || meter_id AS topic, meter_id, ts, power, voltage,
       sign(watts * volts) * ((200 * abs(watts) // abs(volts) + 1) // 2) / 100 AS amperage,
       frequency, coalesce(register, 0) + sum(kwh) OVER (PARTITION BY meter_id ORDER BY ts) AS energy
FROM steps LEFT JOIN {{starting_registers}} USING (meter_id)
