SELECT meter_id[1] AS region, 'Region ' || region AS region_label,
       count(DISTINCT meter_id) AS meter_count, sum(total_energy) / 1000 AS total_kwh,
       avg(avg_power) AS avg_power_w, max(max_power) AS peak_power_w
FROM {{rollups}}
WHERE width = 'daily' AND bucket::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
GROUP BY region
