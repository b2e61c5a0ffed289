WITH bands(band, first_hour, end_hour) AS (VALUES
  ('night', 0, 5), ('morning', 5, 10), ('day', 10, 17), ('evening', 17, 22), ('late', 22, 24)
), covers AS (
  SELECT *, lag(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS previous_ts FROM meter_readings
), pieces AS (
  SELECT meter_id, band, power, date_trunc('day', ts) - to_days(days_back::INT) AS day_start,
         (epoch_us(least(ts, day_start + to_hours(end_hour)))
          - epoch_us(greatest(previous_ts, ts - INTERVAL 1 HOUR, day_start + to_hours(first_hour))))
           / 3.6e9 AS covered
  FROM covers, bands, range(2) AS days(days_back)
  WHERE previous_ts IS NOT NULL AND power IS NOT NULL
)
SELECT meter_id, date_trunc('month', day_start) AS month_start, band,
       sum(covered) AS covered_hours, sum(power / 1000 * covered) AS kwh
FROM pieces
WHERE covered > 0
GROUP BY ALL
