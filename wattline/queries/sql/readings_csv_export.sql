SELECT row_number() OVER (ORDER BY meter_id, ts DESC) AS line_no, * FROM meter_readings
