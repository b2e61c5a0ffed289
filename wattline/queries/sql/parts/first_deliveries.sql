SELECT *
FROM {{decoded_messages}}
WHERE on_topic AND status = 'ok'
QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY message_id) = 1
