SELECT bucket::DATE AS local_date, sum(total_energy) / 1000 AS total_kwh,
       avg(avg_power) AS avg_power_w, max(max_power) AS peak_power_w
FROM {{rollups}}
WHERE width = 'daily' AND bucket >= {{as_of}} - INTERVAL 7 DAY
GROUP BY ALL
ORDER BY local_date
