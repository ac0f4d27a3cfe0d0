-- Each team's days of rest and change of time zone before each game, null before its first.
SELECT
    game_id, game_date, s.team_id, is_home,
    date_diff('day', lag(game_date) OVER history, game_date)::INT AS days_break,
    host.time_zone - lag(host.time_zone) OVER history AS tz_change
FROM (${team_sides}) s
JOIN teams host ON host.team_id = s.home_team_id
WINDOW history AS (PARTITION BY s.team_id ORDER BY game_date, game_id, is_home DESC)
