SELECT date_trunc('day', ts) AS chunk_start, count(*) AS row_count,
       count(*) FILTER (is_added) AS added_rows,
       row_count > added_rows AND chunk_start <= TIMESTAMPTZ '2024-01-26 00:00:00+00' AS first_run,
       (added_rows > 0 OR NOT first_run) AND chunk_start <= TIMESTAMPTZ '2024-01-28 00:00:00+00'
         AS second_run
FROM (
  SELECT ts, false AS is_added FROM meter_readings
  UNION ALL
  SELECT ts, true FROM {{backfill_additions}}
)
GROUP BY chunk_start
