WITH ticks AS (
  SELECT *, CASE WHEN interval_s > 0 THEN interval_s ELSE 300 END AS step,
         unnest(range(0, 28 * 86400, step)) AS elapsed
  FROM meters
)
SELECT meter_id, TIMESTAMPTZ '2024-01-02 00:00:00+00' + to_seconds(elapsed) AS ts,
       (elapsed // step)::INT AS tick_no, step
FROM ticks
WHERE coalesce(ts >= installed_at, true) AND coalesce(ts < removed_at, true)
