SELECT * FROM (${game_weather}) WHERE obs_time IS NOT NULL
