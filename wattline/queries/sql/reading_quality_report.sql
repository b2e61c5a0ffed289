SELECT meter_id, count(*) AS reading_count,
       count(*) FILTER (known < 5) AS incomplete_rows,
       count(*) FILTER (known = 0) AS empty_rows,
       count(*) FILTER (power < 0) AS negative_power,
       count(*) FILTER (voltage NOT BETWEEN 225 AND 235) AS bad_voltage,
       count(*) FILTER (frequency NOT BETWEEN 49.95 AND 50.05) AS bad_frequency,
       count(*) FILTER (voltage <> 0 AND abs(amperage - power / voltage) > 0.01) AS bad_amperage
FROM (
  SELECT *, list_count([power, voltage, amperage, frequency, energy]) AS known FROM meter_readings
)
GROUP BY meter_id
