SELECT *
FROM (${clean_readings})
SEMI JOIN (${long_running_stations}) USING (station_id)
WHERE obs_time BETWEEN TIMESTAMP '2008-03-25 00:00:00' AND TIMESTAMP '2023-11-25 12:00:00'
