WITH latest AS (
  SELECT run_id, phase, layout, query_name,
         arg_max_null(execution_time_ms, seq) AS ms, min(seq) AS first_seq,
         (ms::VARCHAR::DECIMAL(24, 9) * 1000000000)::HUGEINT AS scaled
  FROM query_timings SEMI JOIN {{layouts}} USING (layout)
  GROUP BY run_id, phase, layout, query_name
)
SELECT run_id, layout, query_name, earlier.first_seq, earlier.ms AS before_ms, later.ms AS after_ms,
       later.scaled - earlier.scaled AS rise, nullif(earlier.scaled, 0) AS base
FROM latest AS earlier JOIN latest AS later USING (run_id, layout, query_name)
WHERE earlier.phase = 'before' AND later.phase = 'after'
