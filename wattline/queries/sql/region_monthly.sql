SELECT *, 100 * total_kwh / nullif(sum(total_kwh) OVER (), 0) AS share_pct
FROM {{regions}}
ORDER BY region
