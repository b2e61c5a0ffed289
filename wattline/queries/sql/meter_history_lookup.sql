SELECT meter_id, ts, power, voltage, amperage, frequency, energy
FROM (FROM meter_readings UNION ALL BY NAME FROM {{backfill_additions}})
WHERE meter_id = '10000000500' AND ts >= {{as_of}} - INTERVAL 30 DAY
ORDER BY ts DESC
