WITH added AS (SELECT integers['batter'] AS batter FROM (${screened_pitches}) WHERE reason IS NULL),
published(table_name, is_new) AS (
    SELECT kind, is_new FROM (${label_dimensions_load})
    UNION ALL SELECT 'team', is_new FROM (${team_dimension_load})
    UNION ALL SELECT 'pitcher', is_new FROM (${pitcher_dimension_load})
    UNION ALL SELECT 'game', is_new FROM (${game_dimension_load})
    UNION ALL SELECT 'pitch', false FROM pitches
    UNION ALL SELECT 'pitch', true FROM added
    UNION ALL SELECT 'batter', false FROM (SELECT DISTINCT batter FROM pitches)
    UNION ALL SELECT 'batter', true FROM (SELECT batter FROM added EXCEPT SELECT batter FROM pitches)
)
SELECT
    table_name,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_added,
    count(is_new) AS rows_after
FROM unnest([
    'pitch_type', 'play_event', 'play_description', 'game_type', 'team', 'pitcher', 'game', 'pitch', 'batter'
]) AS reported(table_name)
LEFT JOIN published USING (table_name)
GROUP BY table_name
