SELECT date_trunc('day', ts) AS chunk_start,
       chunk_start < TIMESTAMPTZ '2023-12-31 00:00:00+00' AS dropped,
       CASE WHEN dropped THEN 0 ELSE count(*) END AS raw_rows,
       count(DISTINCT (meter_id, date_trunc('hour', ts))) AS rollup_rows,
       max(power) AS max_power, sum(energy) AS total_energy
FROM meter_readings
GROUP BY chunk_start
