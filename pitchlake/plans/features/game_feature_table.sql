WITH rest AS (${team_rest_and_travel})
SELECT
    g.game_id, year(g.game_date)::INT AS season, is_valid,
    host.days_break AS home_days_break, visitor.days_break AS away_days_break,
    host.tz_change AS home_tz_change, visitor.tz_change AS away_tz_change,
    temp, rhum, prcp, wspd
FROM (${flag_valid_games}) g
JOIN rest host ON host.game_id = g.game_id AND host.is_home
JOIN rest visitor ON visitor.game_id = g.game_id AND NOT visitor.is_home
JOIN (${game_weather}) weather ON weather.game_id = g.game_id
