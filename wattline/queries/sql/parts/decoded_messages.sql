WITH texts AS (
  SELECT *, try(decode(payload)) AS text FROM meter_messages
), objects AS (
  -- DuckDB also accepts NaN, Infinity and trailing commas, so those are looked for outside strings.
  SELECT *, CASE
    WHEN json_valid(text) AND regexp_matches(text, '^\s*\{')
     AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'),
                            '(?i)nan|inf|,\s*[\]}]')
    THEN text END AS object
  FROM texts
), members AS (
  SELECT message_id, member.key, member.type, member.value ->> '$' AS text
  FROM objects, json_each(object) AS member
  WHERE member.key IN ('meter_id', 'timestamp', 'power', 'voltage', 'current', 'frequency', 'energy')
  QUALIFY row_number() OVER (PARTITION BY message_id, member.key ORDER BY member.id DESC) = 1
), typed AS (
  SELECT *,
         CASE WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(try_cast(text AS DOUBLE))
              THEN try_cast(text AS DOUBLE) END AS number,
         CASE WHEN regexp_full_match(
                text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
              THEN try_cast(text AS TIMESTAMPTZ) END AS instant
  FROM members
), fields AS (
  SELECT message_id, count(*) AS key_count,
         max(text) FILTER (key = 'meter_id' AND type = 'VARCHAR') AS meter_id,
         max(instant) FILTER (key = 'timestamp') AS ts,
         max(number) FILTER (key = 'power') AS power,
         max(number) FILTER (key = 'voltage') AS voltage,
         max(number) FILTER (key = 'current') AS amperage,
         max(number) FILTER (key = 'frequency') AS frequency,
         max(number) FILTER (key = 'energy') AS energy,
         bool_and(key IN ('meter_id', 'timestamp') OR type = 'NULL' OR number IS NOT NULL) AS fits
  FROM typed
  GROUP BY message_id
), rated AS (
  SELECT message_id, received_at,
         topic = 'energy/meters' OR starts_with(topic, 'energy/meters/') AS on_topic,
         CASE WHEN payload IS NOT NULL AND text IS NULL THEN 'bad_encoding'
              WHEN object IS NULL THEN 'bad_json'
              WHEN coalesce(key_count, 0) < 7 THEN 'missing_field'
              WHEN meter_id IS NULL OR ts IS NULL THEN 'bad_key'
              WHEN NOT fits THEN 'bad_measure'
              ELSE 'ok' END AS status
  FROM objects LEFT JOIN fields USING (message_id)
)
SELECT rated.*, meter_id, ts, power, voltage, amperage, frequency, energy
FROM rated LEFT JOIN fields ON rated.message_id = fields.message_id AND status = 'ok'
