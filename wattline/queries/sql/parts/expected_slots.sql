WITH slots AS {{expected_readings}}, filled AS (
  SELECT DISTINCT meter_id,
         floor((epoch(ts) - epoch(TIMESTAMPTZ '2024-01-02 00:00:00+00')) / step)::INT AS tick_no
  FROM meter_readings JOIN (SELECT DISTINCT meter_id, step FROM slots) USING (meter_id)
  WHERE power IS NOT NULL
)
SELECT slots.*, filled.tick_no IS NOT NULL AS is_filled
FROM slots LEFT JOIN filled USING (meter_id, tick_no)
