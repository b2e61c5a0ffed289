SELECT width, timezone('Africa/Kigali', bucket)::DATE AS local_date,
       sum(total_energy) AS total_energy
FROM {{rollups}}
WHERE width <> '15min' AND bucket >= {{as_of}} - INTERVAL 7 DAY
GROUP BY ALL
ORDER BY width, local_date
