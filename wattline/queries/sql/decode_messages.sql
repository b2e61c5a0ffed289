SELECT message_id, status, meter_id, ts, power, voltage, amperage, frequency, energy
FROM {{decoded_messages}}
