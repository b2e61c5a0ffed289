WITH latest AS (
  SELECT run_id, query_description, arg_max_null(execution_time_ms, seq) AS ms
  FROM rollup_timings
  GROUP BY ALL
)
SELECT slow.run_id, width, slow.ms AS raw_ms, fast.ms AS rollup_ms,
       coalesce(CASE WHEN fast.ms > 0 THEN slow.ms / fast.ms END, 0) AS speedup,
       CASE WHEN speedup >= 5 THEN 'ok' WHEN speedup >= 2 THEN 'warn' ELSE 'danger' END AS status
FROM {{widths}}
JOIN latest AS slow ON slow.query_description = width || ' - raw'
JOIN latest AS fast
  ON fast.query_description = width || ' - continuous aggregate' AND fast.run_id = slow.run_id
