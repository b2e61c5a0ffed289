SELECT width, meter_id, time_bucket(step, ts) AS bucket, avg(power) AS avg_power
FROM meter_readings, {{widths}}
WHERE meter_id = '10000000500' AND ts >= {{as_of}} - chart_span
GROUP BY width, step, meter_id, bucket
ORDER BY step, bucket
