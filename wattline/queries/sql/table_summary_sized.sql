SELECT * FROM {{table_totals}}
ORDER BY site_id, table_name
