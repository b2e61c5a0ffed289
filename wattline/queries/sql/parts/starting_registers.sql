SELECT meter_id, coalesce(energy, baseline_energy) AS register
FROM (SELECT meter_id, arg_max(energy, ts) AS energy FROM meter_readings GROUP BY meter_id)
FULL JOIN meters USING (meter_id)
