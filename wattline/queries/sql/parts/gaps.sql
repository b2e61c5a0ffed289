SELECT meter_id, substation_id, CASE WHEN interval_s > 0 THEN interval_s ELSE 300 END AS step,
       lag(ts) OVER history AS gap_start, ts AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       energy - lag(energy) OVER history AS energy_change
FROM meter_readings LEFT JOIN meters USING (meter_id)
WINDOW history AS (PARTITION BY meter_id ORDER BY ts)
QUALIFY gap_seconds > 1.5 * step
