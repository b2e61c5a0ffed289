SELECT layout, chunk_start, 1 AS times_compacted, count(*) AS row_count, max(ts) AS newest_ts,
       count(power) AS power_count, sum(energy) AS energy_sum
FROM {{chunked_readings}}
GROUP BY ALL
