WITH typed AS (FROM pitches WHERE pitch_type_id IS NOT NULL),
found AS (
    SELECT 'pitcher' AS lookup, row_number() OVER (ORDER BY game_id, at_bat_number, pitch_number) AS position, *
    FROM typed
    WHERE pitcher = (SELECT pitcher FROM typed GROUP BY ALL ORDER BY count(*) DESC, pitcher LIMIT 1)
    UNION ALL BY NAME
    SELECT 'at_bat' AS lookup, row_number() OVER (ORDER BY pitch_number) AS position, *
    FROM pitches
    SEMI JOIN (
        SELECT game_id, at_bat_number FROM pitches GROUP BY ALL ORDER BY count(*) DESC, game_id, at_bat_number LIMIT 1
    ) USING (game_id, at_bat_number)
    UNION ALL BY NAME
    SELECT 'home_games' AS lookup, row_number() OVER (ORDER BY game_date, game_id) AS position, game_id
    FROM games
    WHERE home_team_id = (SELECT home_team_id FROM games GROUP BY ALL ORDER BY count(*) DESC, home_team_id LIMIT 1)
)
SELECT
    lookup, position, game_id, game_date, home_team_id, away_team_id,
    at_bat_number, pitch_number, pitcher, batter, pitch_type_id, play_event_id, release_speed
FROM found
LEFT JOIN games USING (game_id)
