WITH latest AS (
  SELECT run_id, phase, layout,
         regexp_extract(lower(arg_max_null(total_size, seq)),
                        '^ *([0-9]+)(?:(?:\.([0-9]+))? (bytes|kb|mb|gb|tb|pb))? *$',
                        ['whole', 'fraction', 'unit']) AS size
  FROM size_reports JOIN {{layouts}} USING (table_name)
  GROUP BY ALL
), sizes AS (
  SELECT *, try_cast(
    try_cast(size.whole || size.fraction AS HUGEINT)
      * (1::HUGEINT << (10 * coalesce(list_position(['kb', 'mb', 'gb', 'tb', 'pb'], size.unit), 0)))
      // ('1' || repeat('0', length(size.fraction)))::HUGEINT
    AS BIGINT)::HUGEINT AS bytes
  FROM latest
)
SELECT run_id, layout, earlier.bytes AS uncompressed, later.bytes AS compressed
FROM sizes AS earlier JOIN sizes AS later USING (run_id, layout)
WHERE earlier.phase = 'before' AND later.phase = 'after' AND earlier.bytes > 0 AND later.bytes > 0
