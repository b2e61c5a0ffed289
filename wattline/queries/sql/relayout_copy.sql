SELECT layout, chunk_start, count(*) AS row_count,
       count(*) FILTER (ts >= TIMESTAMPTZ '2024-01-20 10:00:00+00') AS added_rows,
       count(DISTINCT meter_id) AS meter_count, sum(power) AS power_sum
FROM {{chunked_readings}}
WHERE layout <> '1day'
GROUP BY ALL
