SELECT meter_id[1] AS region, meter_id,
       row_number() OVER (PARTITION BY region ORDER BY sum(avg_power) DESC, meter_id)::INT
         AS region_rank,
       sum(avg_power) / 1000 AS kwh,
       100 * kwh / nullif(sum(kwh) OVER (PARTITION BY region), 0) AS share_pct
FROM {{hourly_power}}
WHERE date_trunc('month', timezone('Africa/Kigali', bucket)) = DATE '2024-01-01'
GROUP BY meter_id
QUALIFY region_rank <= 10
