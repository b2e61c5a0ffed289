SELECT meter_id, ts, bool_or(batch_id IS NULL) AS is_stored, count(batch_id) AS backfill_rows,
       count(DISTINCT batch_id) AS batch_count,
       count(DISTINCT [power, voltage, amperage, frequency, energy]) AS version_count,
       min(power) AS min_power, max(power) AS max_power
FROM (SELECT * FROM backfill_readings UNION ALL BY NAME SELECT * FROM meter_readings)
WHERE meter_id IS NOT NULL AND ts IS NOT NULL
GROUP BY meter_id, ts
HAVING version_count > 1
