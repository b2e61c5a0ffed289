SELECT * FROM {{busiest_quarters}}
ORDER BY peak_rank
