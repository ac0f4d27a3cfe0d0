-- Each game once for its host and once for its visitor.
SELECT *, home_team_id AS team_id, true AS is_home FROM games
UNION ALL
SELECT *, away_team_id, false FROM games
