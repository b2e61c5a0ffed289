SELECT meter_id, bool_or(origin = 'meters') AS in_meters, bool_or(origin = 'readings') AS in_readings,
       bool_or(origin = 'backfill') AS in_backfill, bool_or(origin = 'samples') AS in_samples
FROM (
  SELECT meter_id, 'meters' AS origin FROM meters
  UNION ALL SELECT meter_id, 'readings' FROM meter_readings
  UNION ALL SELECT meter_id, 'backfill' FROM backfill_readings
  UNION ALL SELECT meter_id, 'samples' FROM power_samples
)
WHERE meter_id IS NOT NULL
GROUP BY meter_id
ORDER BY meter_id
