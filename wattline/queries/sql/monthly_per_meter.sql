SELECT * FROM {{meter_months}}
ORDER BY month_start, total_energy DESC NULLS FIRST, meter_id
