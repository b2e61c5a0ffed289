WITH midnights AS (
  SELECT meter_id, DATE '2024-01-01' + days::INT AS local_date,
         timezone('Africa/Kigali', local_date::TIMESTAMP) AS midnight
  FROM (SELECT DISTINCT meter_id FROM meter_readings), range(30) AS dates(days)
)
SELECT midnights.meter_id, local_date, ts AS read_ts, energy,
       ts <= midnight - INTERVAL 2 HOUR AS is_stale
FROM midnights
ASOF JOIN (SELECT * FROM meter_readings WHERE energy IS NOT NULL) AS known
  ON midnights.meter_id = known.meter_id AND midnight >= ts
