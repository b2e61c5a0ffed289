WITH arrivals AS (
  SELECT split_part(topic, '/', 3) AS meter_id, received_at,
         received_at > lag(received_at) OVER (PARTITION BY topic ORDER BY received_at)
           + INTERVAL 2 HOUR AS is_new
  FROM meter_messages
  WHERE regexp_full_match(topic, 'energy/meters/[^/]+')
), runs AS (
  SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY meter_id ORDER BY received_at) AS run
  FROM arrivals
)
SELECT meter_id, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS message_count
FROM runs
GROUP BY meter_id, run
