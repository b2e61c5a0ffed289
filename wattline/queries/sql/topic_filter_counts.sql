WITH filters(topic_filter, pattern) AS (VALUES
  ('energy/meters/#', 'energy/meters(/.*)?'),
  ('energy/meters/+', 'energy/meters/[^/]*'),
  ('energy/+/+/status', 'energy/[^/]*/[^/]*/status'),
  ('+/meters/#', '([^$/][^/]*)?/meters(/.*)?'),
  ('#', '([^$].*)?')
)
SELECT topic_filter, count(message_id) AS message_count, count(DISTINCT topic) AS topic_count,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM filters LEFT JOIN meter_messages ON regexp_full_match(topic, pattern, 's')
GROUP BY topic_filter
