SELECT * FROM (VALUES
  ('3h', 10800, '3-hour chunks', 'energy_readings_3h'),
  ('1day', 86400, '1-day chunks', 'energy_readings'),
  ('1week', 604800, '1-week chunks', 'energy_readings_week')
) AS layouts(name, chunk_seconds, layout, table_name)
