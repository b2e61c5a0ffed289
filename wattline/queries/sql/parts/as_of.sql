SELECT TIMESTAMPTZ '2024-01-30 12:20:00+00'
