SELECT game_id, choice.station_id, reading.* EXCLUDE (station_id)
FROM games
LEFT JOIN (${ballpark_station_choice}) choice ON choice.team_id = home_team_id
LEFT JOIN (${clean_readings}) reading
    ON reading.station_id = choice.station_id AND obs_time BETWEEN game_date AND game_date + INTERVAL 12 HOUR
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY obs_time) = 1
