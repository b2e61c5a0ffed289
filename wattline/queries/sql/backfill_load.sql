SELECT * FROM {{backfill_additions}}
