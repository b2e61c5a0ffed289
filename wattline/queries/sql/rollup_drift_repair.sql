SELECT meter_id, date_trunc('hour', ts) AS bucket, count(*) FILTER (is_late) AS late_rows,
       bool_and(is_late) AS was_missing, avg(power) FILTER (NOT is_late) AS old_avg_power,
       avg(power) AS avg_power, max(power) AS max_power, sum(energy) AS total_energy
FROM (
  SELECT *, false AS is_late FROM meter_readings
  UNION ALL
  SELECT *, true FROM {{backfill_additions}}
)
WHERE bucket < {{as_of}} - INTERVAL 7 DAY
GROUP BY meter_id, bucket
HAVING late_rows > 0
