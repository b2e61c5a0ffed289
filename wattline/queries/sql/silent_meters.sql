WITH heard AS (
  SELECT meter_id, max(ts) AS last_ts, min(epoch_us({{as_of}}) - epoch_us(ts)) / 3.6e9 AS lag_hours
  FROM meter_readings
  WHERE ts <= {{as_of}}
  GROUP BY meter_id
)
SELECT meter_id, meters.meter_id IS NOT NULL AS is_listed, last_ts, lag_hours,
       CASE WHEN last_ts IS NULL THEN 'never' WHEN lag_hours < 2 THEN 'ok'
            WHEN lag_hours < 6 THEN 'warn' ELSE 'danger' END AS status
FROM meters FULL JOIN heard USING (meter_id)
WHERE coalesce(removed_at > {{as_of}}, true)
