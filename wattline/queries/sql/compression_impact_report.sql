SELECT run_id, 'performance' AS section, layout, query_name, before_ms, after_ms,
       sign(rise * base) * ((20000 * abs(rise) // abs(base) + 1) // 2) / 100 AS pct_change
FROM {{paired_timings}}
UNION ALL BY NAME
SELECT run_id, 'compression_ratio' AS section, layout, '' AS query_name,
       uncompressed::BIGINT AS uncompressed_bytes, compressed::BIGINT AS compressed_bytes,
       ((200 * uncompressed // compressed + 1) // 2) / 100 AS compression_ratio
FROM {{paired_sizes}}
