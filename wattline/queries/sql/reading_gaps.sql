SELECT meter_id, gap_start, gap_end, gap_seconds,
       floor(gap_seconds / step + 0.5)::BIGINT - 1 AS missed_readings, energy_change
FROM {{gaps}}
