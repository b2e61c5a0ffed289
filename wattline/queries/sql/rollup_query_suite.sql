WITH series AS (
  SELECT width, ' - raw' AS origin, time_bucket(step, ts) AS bucket, avg(power) AS avg_power
  FROM meter_readings, {{widths}}
  WHERE meter_id = '10000000500' AND ts >= {{as_of}} - chart_span
  GROUP BY ALL
  UNION ALL
  SELECT width, ' - continuous aggregate', bucket, avg_power
  FROM {{rollups}} JOIN {{widths}} USING (width)
  WHERE meter_id = '10000000500' AND bucket >= {{as_of}} - chart_span
), asked AS (
  SELECT width, origin FROM {{widths}}, (VALUES (' - raw'), (' - continuous aggregate')) AS t(origin)
)
SELECT width || origin AS query_description, count(bucket) AS result_rows,
       sum(avg_power) AS value_sum
FROM asked LEFT JOIN series USING (width, origin)
GROUP BY ALL
