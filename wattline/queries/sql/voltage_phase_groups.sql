WITH RECURSIVE fed AS (
  SELECT meter_id, substation_id FROM meters WHERE substation_id IS NOT NULL
), series AS (
  SELECT meter_id, substation_id, date_trunc('hour', ts) AS bucket, avg(voltage) AS volts
  FROM meter_readings JOIN fed USING (meter_id)
  WHERE voltage > 0
  GROUP BY ALL
), links AS (
  SELECT one.meter_id, other.meter_id AS peer_id
  FROM series AS one JOIN series AS other USING (substation_id, bucket)
  WHERE one.meter_id <> other.meter_id
  GROUP BY ALL
  HAVING count(*) >= 24 AND min(one.volts) < max(one.volts) AND min(other.volts) < max(other.volts)
     AND corr(one.volts, other.volts) >= 0.9
), reached AS (
  SELECT meter_id AS origin, meter_id FROM fed
  UNION
  SELECT origin, peer_id FROM reached JOIN links USING (meter_id)
)
SELECT fed.meter_id, substation_id, min(reached.meter_id) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.meter_id = fed.meter_id) AS link_count
FROM fed JOIN reached ON fed.meter_id = origin
GROUP BY fed.meter_id, substation_id
