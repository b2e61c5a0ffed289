SELECT count(*) AS region_count, coalesce(sum(total_kwh), 0) / 1000 AS total_mwh,
       first(region_label ORDER BY total_kwh DESC, region) FILTER (total_kwh IS NOT NULL)
         AS top_region,
       max(total_kwh) AS top_region_kwh
FROM {{regions}}
