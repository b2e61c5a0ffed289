WITH levels AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS bucket, count(*) AS n,
         list(frequency ORDER BY frequency)[(n + 1) // 2] AS level
  FROM meter_readings
  WHERE frequency IS NOT NULL
  GROUP BY bucket
), runs AS (
  SELECT *, CASE WHEN level < 49.95 THEN 'low' ELSE 'high' END AS kind,
         epoch(bucket) / 300 - row_number() OVER (PARTITION BY kind ORDER BY bucket) AS run
  FROM levels
  WHERE n >= 3 AND level NOT BETWEEN 49.95 AND 50.05
)
SELECT min(bucket) AS event_start, max(bucket) + INTERVAL 5 MINUTE AS event_end, kind,
       sum(n)::BIGINT AS value_count,
       CASE kind WHEN 'low' THEN min(level) ELSE max(level) END AS worst_level
FROM runs
GROUP BY kind, run
