SELECT * FROM (VALUES
  ('15min', INTERVAL 15 MINUTE, INTERVAL 1 DAY, INTERVAL 3 DAY, INTERVAL 0 DAY),
  ('hourly', INTERVAL 1 HOUR, INTERVAL 7 DAY, INTERVAL 7 DAY, INTERVAL 0 DAY),
  ('daily', INTERVAL 1 DAY, INTERVAL 30 DAY, INTERVAL 30 DAY, INTERVAL 1 DAY)
) AS widths(width, step, chart_span, start_offset, end_offset)
