WITH amounts AS (
  SELECT site_id, table_name, coalesce(size_bytes, 0) AS bytes, exponent,
         (2 * abs(bytes::HUGEINT) // (1::HUGEINT << (10 * exponent)) + 1) // 2 AS amount
  FROM {{table_totals}}, range(6) AS units(exponent)
)
SELECT site_id, table_name, bytes AS size_bytes,
       arg_min(sign(bytes) * amount || ' ' || ['bytes', 'kB', 'MB', 'GB', 'TB', 'PB'][exponent + 1],
               exponent) AS total_size
FROM amounts
WHERE amount < 10240 OR exponent = 5
GROUP BY ALL
