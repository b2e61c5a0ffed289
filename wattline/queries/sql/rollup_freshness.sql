WITH newest AS (
  SELECT width, max(bucket) AS last_bucket
  FROM {{widths}} LEFT JOIN {{rollups}} USING (width)
  WHERE width <> '15min'
  GROUP BY width
), lags AS (
  SELECT *, round((epoch({{as_of}}) - epoch(last_bucket)) / 3600, 1) AS lag_hours FROM newest
)
SELECT *, CASE WHEN lag_hours < 2 THEN 'ok' WHEN lag_hours < 6 THEN 'warn' ELSE 'danger' END AS status
FROM lags
