SELECT date_trunc('day', ts) AS chunk_start, chunk_start + INTERVAL 1 DAY AS chunk_end,
       count(*) AS row_count, count(DISTINCT meter_id) AS meter_count,
       min(ts) AS first_ts, max(ts) AS last_ts, sum(power) AS power_sum
FROM meter_readings
GROUP BY chunk_start
