WITH outcomes AS (
  SELECT message_id, received_at,
         CASE WHEN NOT on_topic THEN 'off_topic'
              WHEN status <> 'ok' THEN 'malformed'
              WHEN is_stored THEN 'already_stored'
              WHEN message_id > min(message_id) OVER (PARTITION BY on_topic, meter_id, ts)
                THEN 'repeated'
              ELSE 'added' END AS outcome
  FROM {{decoded_messages}}
  LEFT JOIN (SELECT meter_id, ts, true AS is_stored FROM meter_readings) USING (meter_id, ts)
)
SELECT date_trunc('hour', received_at) AS arrival_hour, outcome, count(*) AS message_count,
       min(message_id) AS first_message_id
FROM outcomes
GROUP BY ALL
