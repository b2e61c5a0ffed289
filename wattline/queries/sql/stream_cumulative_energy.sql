WITH clocks AS (
  SELECT *, greatest(TIMESTAMPTZ '2024-01-30 13:00:00+00', max(ts) OVER (
           PARTITION BY meter_id ORDER BY sample_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
         )) AS clock,
         coalesce(power, 0) / 1000 * greatest(epoch_us(ts) - epoch_us(clock), 0) / 3.6e9 AS kwh
  FROM power_samples
)
SELECT sample_id, meter_id, ts, ts <= clock AS is_late,
       coalesce(register, 0) + sum(kwh) OVER (PARTITION BY meter_id ORDER BY sample_id) AS energy,
       round(energy, 4) AS energy_rounded
FROM clocks LEFT JOIN {{starting_registers}} USING (meter_id)
