WITH changes AS (
  SELECT *, rtrim(regexp_extract_all(query_name, '[^ \t\n\v\f\r]+')[2], ':') AS digits,
         sign(rise * base) * ((2000 * abs(rise) // abs(base) + 1) // 2) / 10 AS pct
  FROM {{paired_timings}}
  WHERE regexp_full_match(digits, '[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY run_id, layout, digits ORDER BY first_seq DESC) = 1
)
SELECT run_id, 'Q' || digits AS query_label,
       max(pct) FILTER (layout = '3-hour chunks') AS pct_3h,
       max(pct) FILTER (layout = '1-day chunks') AS pct_1day,
       max(pct) FILTER (layout = '1-week chunks') AS pct_1week
FROM changes
GROUP BY run_id, digits
ORDER BY run_id, digits::DOUBLE, query_label
