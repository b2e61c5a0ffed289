WITH silences AS {{gaps}}, instants AS (
  SELECT DISTINCT substation_id, unnest([gap_start, gap_end]) AS instant FROM silences
), levels AS (
  SELECT instants.substation_id, instant, count(meter_id) AS silent, list(meter_id) AS ids
  FROM instants LEFT JOIN silences
    ON instants.substation_id = silences.substation_id AND gap_start <= instant AND instant < gap_end
  GROUP BY ALL
), rated AS (
  SELECT *, silent >= 3 AND 4 * silent >= listed AS is_out
  FROM levels
  JOIN (SELECT substation_id, count(*) AS listed FROM meters GROUP BY ALL) USING (substation_id)
), runs AS (
  SELECT *, lead(instant) OVER history AS next_instant,
         count(*) FILTER (NOT is_out) OVER history AS run
  FROM rated
  WINDOW history AS (PARTITION BY substation_id ORDER BY instant)
)
SELECT substation_id, min(instant) AS outage_start, max(next_instant) AS outage_end,
       max(silent) AS peak_silent, list_unique(flatten(list(ids)))::BIGINT AS meter_count
FROM runs
WHERE is_out
GROUP BY substation_id, run
