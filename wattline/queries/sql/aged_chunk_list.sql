SELECT chunk_catalog.*, NOT is_compressed AND coalesce(compression_enabled, false) AS is_due
FROM chunk_catalog LEFT JOIN table_catalog USING (site_id, table_name)
WHERE chunk_end <= {{as_of}} - INTERVAL 24 HOUR
