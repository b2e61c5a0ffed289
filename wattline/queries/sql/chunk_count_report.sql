SELECT site_id, table_name, count(*) AS chunk_count
FROM chunk_catalog
WHERE starts_with(table_name, 'energy_readings')
GROUP BY ALL
ORDER BY site_id, table_name
