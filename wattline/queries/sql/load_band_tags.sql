WITH bands(band, first_hour, last_hour, mult_lo, mult_hi) AS (VALUES
  ('night', 0, 4, 0.2, 0.4),
  ('morning', 5, 9, 0.8, 1.5),
  ('day', 10, 16, 0.5, 0.9),
  ('evening', 17, 21, 1.2, 2.0),
  ('late', 22, 23, 0.4, 0.7)
)
SELECT meter_id, ts, band, mult_lo::DOUBLE AS mult_lo, mult_hi::DOUBLE AS mult_hi,
       CASE WHEN power < 500 * bands.mult_lo - 50 THEN 'below'
            WHEN power > 500 * bands.mult_hi + 50 THEN 'above'
            WHEN power IS NOT NULL THEN 'within' END AS verdict
FROM meter_readings JOIN bands ON hour(ts) BETWEEN first_hour AND last_hour
