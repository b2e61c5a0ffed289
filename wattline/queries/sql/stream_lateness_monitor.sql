WITH delays AS (
  SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay
  FROM {{decoded_messages}}
  WHERE on_topic
)
SELECT time_bucket(INTERVAL 15 MINUTE, received_at) AS window_start, count(*) AS message_count,
       count(*) FILTER (status <> 'ok') AS malformed,
       count(*) FILTER (delay < 0) AS ahead,
       count(*) FILTER (delay BETWEEN 0 AND 300) AS on_time,
       count(*) FILTER (delay > 300 AND delay <= 3 * 86400) AS late,
       count(*) FILTER (delay > 3 * 86400) AS too_late,
       max(delay) AS max_delay_s
FROM delays
GROUP BY ALL
