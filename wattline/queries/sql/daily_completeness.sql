SELECT meter_id, ts::DATE AS utc_date, count(*) AS expected_slots,
       count(*) FILTER (is_filled) AS filled_slots,
       100 * filled_slots / expected_slots AS completeness_pct
FROM {{expected_slots}}
GROUP BY meter_id, utc_date
