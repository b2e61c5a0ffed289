WITH hours AS (
  SELECT timezone('Africa/Kigali', bucket) AS local_time, total_energy
  FROM {{rollups}}
  WHERE width = 'hourly' AND bucket <= {{as_of}} AND local_time >= TIMESTAMP '2024-01-29'
)
SELECT hour(local_time)::INT AS local_hour,
       coalesce(sum(total_energy) FILTER (day(local_time) = 30), 0) AS today_energy,
       coalesce(sum(total_energy) FILTER (day(local_time) = 29), 0) AS yesterday_energy
FROM hours
GROUP BY ALL
ORDER BY local_hour
