WITH steps AS (
  SELECT *, energy - lag(energy) OVER history AS advance,
         epoch_us(ts) - epoch_us(lag(ts) OVER history) AS elapsed
  FROM meter_readings
  WINDOW history AS (PARTITION BY meter_id ORDER BY ts)
)
SELECT meter_id, count(*) AS pair_count, sum(advance) AS register_kwh,
       sum(greatest(power, 0) / 1000 * elapsed / 3.6e9) AS implied_kwh,
       register_kwh / nullif(implied_kwh, 0) AS ratio,
       coalesce(ratio NOT BETWEEN 0.9 AND 1.1, false) AS is_suspect
FROM steps
WHERE elapsed <= 65 * 6e7 AND advance >= 0 AND power IS NOT NULL
GROUP BY meter_id
