SELECT * FROM {{todays_hours}}
ORDER BY hour_start
