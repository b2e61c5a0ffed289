WITH buckets AS (
  SELECT phase, width, as_of, meter_id, time_bucket(step, ts) AS bucket,
         avg(power) AS avg_power, max(power) AS max_power, sum(energy) AS total_energy
  FROM meter_readings, {{widths}}, {{as_of}} AS clock(as_of),
       (VALUES ('stale'), ('refreshed')) AS phases(phase)
  WHERE width <> '15min' AND (
    ts < as_of - INTERVAL 2 DAY
    OR phase = 'refreshed' AND bucket >= as_of - start_offset AND bucket + step <= as_of - end_offset
  )
  GROUP BY ALL
), dated AS (
  SELECT *, timezone('Africa/Kigali', bucket) AS local_time FROM buckets
), items AS (
  SELECT *, if(local_time::DATE = '2024-01-30', 'today', 'yesterday') AS panel,
         strftime(local_time, '%H') AS item
  FROM dated WHERE width = 'hourly' AND local_time::DATE IN ('2024-01-29', '2024-01-30')
  UNION ALL
  SELECT *, 'week', strftime(local_time, '%Y-%m-%d')
  FROM dated WHERE width = 'daily' AND bucket >= as_of - INTERVAL 7 DAY
  UNION ALL
  SELECT *, 'month', left(meter_id, 1)
  FROM dated WHERE width = 'daily' AND strftime(local_time, '%Y-%m') = '2024-01'
  UNION ALL
  SELECT *, 'freshness', width FROM dated QUALIFY bucket = max(bucket) OVER (PARTITION BY phase, width)
)
SELECT phase, panel, item, count(DISTINCT meter_id) AS meter_count,
       sum(total_energy) / 1000 AS total_kwh, avg(avg_power) AS avg_power_w,
       max(max_power) AS peak_power_w, epoch(max(as_of) - max(bucket)) / 3600 AS lag_hours
FROM items GROUP BY ALL
