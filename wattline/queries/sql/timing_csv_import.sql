WITH names AS (
  SELECT prefix || name || '.csv' AS file_name, phase, layout
  FROM {{layouts}}, (VALUES ('readings_', 'before'), ('compressed_', 'after')) AS t(prefix, phase)
), files AS (
  SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines
  FROM timing_files JOIN names USING (file_name)
), lines AS (
  SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no FROM files
), records AS (
  SELECT *, regexp_extract(
    line, '^(?:"((?:[^"]|"")*)"|([^",]*))(,)(\d+(?:\.\d+)?|"(?:\d+(?:\.\d+)?)?"|)$',
    ['quoted', 'plain', 'comma', 'time']) AS field
  FROM lines
  WHERE line_no > 1 AND line <> ''
)
SELECT file_id, line_no, run_id, phase, layout, coalesce(field.comma = ',', false) AS is_valid,
       nullif(concat(replace(field.quoted, '""', '"'), field.plain), '') AS query_name,
       try_cast(trim(field.time, '"') AS DOUBLE) AS execution_time_ms
FROM records
