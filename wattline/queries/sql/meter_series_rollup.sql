SELECT width, meter_id, bucket, avg_power
FROM {{rollups}} JOIN {{widths}} USING (width)
WHERE meter_id = '10000000500' AND bucket >= {{as_of}} - chart_span
ORDER BY step, bucket
