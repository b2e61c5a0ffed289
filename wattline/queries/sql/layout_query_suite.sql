WITH answers(query_no, result_rows, value_sum) AS (
  SELECT 1, count(*), sum(avg_power) FROM {{todays_hours}}
  UNION ALL SELECT 2, count(*), sum(avg_power) FROM {{busiest_quarters}}
  UNION ALL SELECT 3, count(*), sum(total_energy) FROM {{meter_months}}
  UNION ALL SELECT 4, 1, avg(power) FROM meter_readings
)
SELECT name AS layout, phase, answers.*
FROM {{layouts}}, (VALUES ('before'), ('after')) AS phases(phase), answers
