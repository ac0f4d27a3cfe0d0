SELECT
    game_id, game_date, home_team_id,
    ifnull(date_diff('day', lag(game_date) OVER home_games, game_date), 999)::INT AS days_since_home,
    row_number() OVER (ORDER BY game_date, game_id) AS position
FROM games
WINDOW home_games AS (PARTITION BY home_team_id ORDER BY game_date, game_id)
