SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS period_start, avg(power) AS avg_power,
       row_number() OVER (ORDER BY avg_power DESC NULLS FIRST, period_start)::INT AS peak_rank
FROM meter_readings
WHERE ts >= {{as_of}} - INTERVAL 7 DAY
GROUP BY period_start
QUALIFY peak_rank <= 10
