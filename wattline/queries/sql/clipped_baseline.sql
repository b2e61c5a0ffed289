WITH RECURSIVE kept AS (
  SELECT 0 AS pass, meter_id, hour(ts)::INT AS hour_of_day, power
  FROM meter_readings
  WHERE power IS NOT NULL
  UNION ALL
  SELECT pass + 1, meter_id, hour_of_day, power
  FROM kept
  WHERE pass < 10
  WINDOW peers AS (PARTITION BY meter_id, hour_of_day)
  QUALIFY min(power) OVER peers = max(power) OVER peers
       OR abs(power - avg(power) OVER peers) <= 3 * stddev_samp(power) OVER peers
), passes AS (
  SELECT meter_id, hour_of_day, pass, count(*) AS n, avg(power) AS mean, min(power) AS lowest,
         max(power) AS highest
  FROM kept
  GROUP BY ALL
)
SELECT meter_id, hour_of_day, max(n) AS value_count, min(n) AS kept_count,
       count(DISTINCT n)::INT - 1 AS rounds, arg_max(mean, pass) AS base_power,
       max(lowest) AS min_kept, min(highest) AS max_kept
FROM passes
GROUP BY ALL
