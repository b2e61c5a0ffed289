SELECT site_id, table_name, compression_enabled, count(chunk_id) AS chunk_count,
       count(*) FILTER (is_compressed) AS compressed_chunks,
       compressed_chunks > 0 AS any_compressed, sum(size_bytes)::BIGINT AS size_bytes
FROM table_catalog LEFT JOIN chunk_catalog USING (site_id, table_name)
GROUP BY site_id, table_name, compression_enabled
