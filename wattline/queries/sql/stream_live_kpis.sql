SELECT time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(15 * quarters_back) AS window_start,
       count(*) AS reading_count, count(DISTINCT meter_id) AS active_meters,
       avg(power) AS avg_power, max(power) AS peak_power
FROM meter_readings, range(4) AS windows(quarters_back)
GROUP BY ALL
