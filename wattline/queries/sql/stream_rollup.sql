SELECT width, meter_id, time_bucket(step, ts) AS bucket, count(*) AS reading_count,
       avg(power) AS avg_power, max(power) AS max_power, sum(energy) AS total_energy
FROM {{first_deliveries}}, {{widths}}
WHERE bucket >= received_at - start_offset
GROUP BY ALL
