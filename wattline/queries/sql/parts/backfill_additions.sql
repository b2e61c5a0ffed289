SELECT meter_id, ts, power, voltage, amperage, frequency, energy
FROM backfill_readings ANTI JOIN meter_readings USING (meter_id, ts)
WHERE meter_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY meter_id, ts
  ORDER BY batch_id, power NULLS FIRST, voltage NULLS FIRST, amperage NULLS FIRST,
           frequency NULLS FIRST, energy NULLS FIRST
) = 1
