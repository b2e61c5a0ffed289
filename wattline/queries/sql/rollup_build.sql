SELECT * FROM {{rollups}}
