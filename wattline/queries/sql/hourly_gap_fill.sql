WITH measured AS {{hourly_power}}, hours AS (
  SELECT meter_id, unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR)) AS bucket
  FROM measured
  GROUP BY meter_id
)
SELECT hours.*,
       earlier.avg_power + (later.avg_power - earlier.avg_power)
         * (epoch(hours.bucket) - epoch(earlier.bucket))
         / greatest(epoch(later.bucket) - epoch(earlier.bucket), 1) AS avg_power,
       earlier.bucket <> later.bucket AS is_estimated
FROM hours
ASOF JOIN measured AS earlier ON hours.meter_id = earlier.meter_id AND hours.bucket >= earlier.bucket
ASOF JOIN measured AS later ON hours.meter_id = later.meter_id AND hours.bucket <= later.bucket
