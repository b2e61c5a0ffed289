SELECT coalesce(sum(energy) FILTER (ts >= TIMESTAMPTZ '2024-01-29 22:00:00+00'), 0) / 1000
         AS today_kwh,
       coalesce(sum(energy) FILTER (ts < TIMESTAMPTZ '2024-01-29 22:00:00+00'), 0) / 1000
         AS yesterday_kwh,
       coalesce(100 * (today_kwh - yesterday_kwh) / nullif(yesterday_kwh, 0), 0) AS delta_pct
FROM meter_readings
WHERE ts >= TIMESTAMPTZ '2024-01-28 22:00:00+00' AND ts < TIMESTAMPTZ '2024-01-30 13:00:00+00'
