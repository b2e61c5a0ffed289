WITH kinds AS (
  SELECT *, CASE WHEN voltage < 225 THEN 'sag' WHEN voltage > 235 THEN 'swell' ELSE '' END AS kind
  FROM meter_readings
  WHERE voltage IS NOT NULL
), breaks AS (
  SELECT *, kind <> lag(kind) OVER history OR ts > lag(ts) OVER history + INTERVAL 2 HOUR AS is_new
  FROM kinds
  WINDOW history AS (PARTITION BY meter_id ORDER BY ts)
), runs AS (
  SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY meter_id ORDER BY ts) AS run FROM breaks
)
SELECT meter_id, min(ts) AS event_start, max(ts) AS event_end, kind, count(*) AS reading_count,
       CASE kind WHEN 'sag' THEN min(voltage) ELSE max(voltage) END AS worst_voltage
FROM runs
WHERE kind <> ''
GROUP BY meter_id, kind, run
