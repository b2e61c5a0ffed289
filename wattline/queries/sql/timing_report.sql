WITH latest AS (
  SELECT run_id, phase, name,
         try_cast(regexp_extract(query_name, 'Query[ \t\n\v\f\r]+([0-9]+)', 1) AS BIGINT) AS query_no,
         nullif(arg_max_null(execution_time_ms, seq), 0) AS ms
  FROM query_timings JOIN {{layouts}} USING (layout)
  WHERE query_no IS NOT NULL
  GROUP BY ALL
)
SELECT run_id, phase, query_no, max(ms) FILTER (name = '3h') AS ms_3h,
       max(ms) FILTER (name = '1day') AS ms_1day, max(ms) FILTER (name = '1week') AS ms_1week
FROM latest
GROUP BY ALL
ORDER BY run_id, phase, query_no
