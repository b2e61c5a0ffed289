WITH sorted AS (
  SELECT meter_id[1] AS region, list(power ORDER BY power DESC) AS powers, count(*) AS value_count
  FROM meter_readings
  WHERE power IS NOT NULL
  GROUP BY region
)
SELECT region, pct::INT AS exceed_pct,
       powers[greatest((pct * value_count + 99) // 100, 1)] AS power, value_count
FROM sorted, range(101) AS percents(pct)
