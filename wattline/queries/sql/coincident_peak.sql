WITH demands AS (
  SELECT meter_id[1] AS region, timezone('Africa/Kigali', bucket)::DATE AS local_date, *
  FROM {{hourly_power}}
), hours AS (
  SELECT region, local_date, bucket, sum(avg_power) AS demand,
         max(demand) OVER (PARTITION BY region, local_date) AS peak
  FROM demands
  GROUP BY region, local_date, bucket
), together AS (
  SELECT region, local_date, min(bucket) FILTER (peak - demand <= 0.000001) AS peak_hour,
         max(demand) AS peak_w, avg(demand) AS mean_w
  FROM hours
  GROUP BY ALL
), separately AS (
  SELECT region, local_date, count(*) AS meter_count, sum(own_peak) AS separate_peaks_w
  FROM (SELECT region, local_date, meter_id, max(avg_power) AS own_peak FROM demands GROUP BY ALL)
  GROUP BY ALL
)
SELECT region, local_date, meter_count, peak_hour, peak_w, mean_w, separate_peaks_w,
       peak_w / nullif(separate_peaks_w, 0) AS coincidence
FROM together JOIN separately USING (region, local_date)
