WITH starts AS (
    SELECT
        game_id,
        try_cast(regexp_extract(data ->> '$.datetime.dateTime', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)Z$', 1) AS TIMESTAMP)
            AS start_time
    FROM (${valid_documents})
)
SELECT game_id, choice.station_id, start_time, reading.* EXCLUDE (station_id)
FROM games
LEFT JOIN starts USING (game_id)
LEFT JOIN (${ballpark_station_choice}) choice ON choice.team_id = home_team_id
LEFT JOIN (${clean_readings}) reading
    ON reading.station_id = choice.station_id AND obs_time BETWEEN start_time AND start_time + INTERVAL 12 HOUR
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY obs_time) = 1
