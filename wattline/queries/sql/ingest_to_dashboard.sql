WITH loaded AS (
  SELECT * FROM meter_readings UNION ALL SELECT * FROM {{backfill_additions}}
), stored AS (
  SELECT meter_id, ts, power, energy FROM loaded
  UNION ALL
  SELECT meter_id, ts, power, energy FROM {{first_deliveries}} ANTI JOIN loaded USING (meter_id, ts)
), days AS (
  SELECT meter_id, ts::DATE AS utc_date, count(*) AS readings, avg(power) AS avg_power,
         max(power) AS max_power, sum(energy) AS total_energy
  FROM stored
  WHERE utc_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
  GROUP BY ALL
)
SELECT meter_id[1] AS region, utc_date, count(*) AS meter_count,
       sum(readings)::BIGINT AS reading_count, sum(total_energy) / 1000 AS total_kwh,
       avg(avg_power) AS avg_power_w, max(max_power) AS peak_power_w
FROM days
GROUP BY ALL
