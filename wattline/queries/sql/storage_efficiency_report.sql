SELECT run_id, layout,
       ((uncompressed + 524288) // 1048576)::DOUBLE AS uncompressed_mb,
       ((compressed + 524288) // 1048576)::DOUBLE AS compressed_mb,
       ((200 * uncompressed // compressed + 1) // 2) / 100 AS compression_ratio,
       sign(uncompressed - compressed)
         * ((2000 * abs(uncompressed - compressed) // uncompressed + 1) // 2) / 10 AS space_saved_pct
FROM {{paired_sizes}}
