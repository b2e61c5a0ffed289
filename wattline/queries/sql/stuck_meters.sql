WITH runs AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts)
          - row_number() OVER (PARTITION BY meter_id, power ORDER BY ts) AS run
  FROM meter_readings
  WHERE power IS NOT NULL
)
SELECT meter_id, min(ts) AS run_start, max(ts) AS run_end, count(*) AS reading_count, power
FROM runs
GROUP BY meter_id, power, run
HAVING reading_count >= 6
