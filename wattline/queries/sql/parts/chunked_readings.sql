SELECT name AS layout,
       to_timestamp(floor(epoch(date_trunc('second', ts)) / chunk_seconds) * chunk_seconds)
         AS chunk_start,
       meter_readings.*
FROM meter_readings, {{layouts}}
