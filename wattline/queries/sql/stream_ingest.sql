SELECT meter_id, ts, power, voltage, amperage, frequency, energy
FROM {{first_deliveries}} ANTI JOIN meter_readings USING (meter_id, ts)
