WITH steps AS (
  SELECT *, energy - lag(energy) OVER (PARTITION BY meter_id ORDER BY ts) AS advance
  FROM meter_readings
  WHERE energy IS NOT NULL
  QUALIFY advance IS NOT NULL
)
SELECT meter_id, timezone('Africa/Kigali', ts)::DATE AS local_date,
       sum(CASE WHEN advance < 0 THEN energy ELSE advance END) AS consumed_kwh,
       count(*) AS step_count, count(*) FILTER (advance < 0) AS reset_count
FROM steps
GROUP BY ALL
