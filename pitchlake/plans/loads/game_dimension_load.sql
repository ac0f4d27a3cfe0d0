WITH all_teams AS (${team_dimension_load}),
staged_games AS (
    SELECT game_id, game_day, home_team, away_team
    FROM (${staged_keys})
    WHERE game_id IS NOT NULL AND game_day IS NOT NULL AND home_team <> 'NaN' AND away_team <> 'NaN'
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY game_day, home_team, away_team) = 1
)
SELECT *, false AS is_new FROM games
UNION ALL
SELECT game_id, game_day, host.team_id, visitor.team_id, true
FROM staged_games
ANTI JOIN games USING (game_id)
JOIN all_teams host ON host.abbrev = home_team
JOIN all_teams visitor ON visitor.abbrev = away_team
