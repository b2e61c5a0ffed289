SELECT run_id, layout, query_name, execution_time_ms
FROM query_timings SEMI JOIN {{layouts}} USING (layout)
WHERE phase = 'after' AND contains(query_name, 'Query 4')
QUALIFY row_number() OVER (PARTITION BY run_id, layout ORDER BY seq) = 1
