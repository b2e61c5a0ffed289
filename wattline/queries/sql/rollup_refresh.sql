SELECT width, meter_id, time_bucket(step, ts) AS bucket,
       avg(power) AS avg_power, max(power) AS max_power, sum(energy) AS total_energy
FROM (
  SELECT *, false AS is_late FROM meter_readings
  UNION ALL
  SELECT *, true FROM {{backfill_additions}}
), {{widths}}, {{as_of}} AS clock(as_of)
WHERE NOT is_late OR (bucket >= as_of - start_offset AND bucket + step <= as_of - end_offset)
GROUP BY ALL
