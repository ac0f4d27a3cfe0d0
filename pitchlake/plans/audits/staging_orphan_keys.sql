WITH staged AS (
    SELECT *, try_cast(regexp_extract(column_value, '^ *[+-]?\d+ *$') AS BIGINT) AS id, count(*) AS row_count
    FROM (${staged_cells})
    WHERE column_value <> 'NaN'
    GROUP BY ALL
)
SELECT column_name, column_value AS orphan_value, row_count
FROM staged
WHERE CASE column_name
    WHEN 'game_pk' THEN id IN (SELECT game_id FROM games)
    WHEN 'pitcher' THEN id IN (SELECT pitcher_id FROM pitchers)
    WHEN 'home_team' THEN column_value IN (SELECT abbrev FROM teams)
    WHEN 'away_team' THEN column_value IN (SELECT abbrev FROM teams)
    WHEN 'pitch_type' THEN column_value IN (SELECT label FROM code_labels WHERE kind = 'pitch_type')
    WHEN 'events' THEN column_value IN (SELECT label FROM code_labels WHERE kind = 'play_event')
    WHEN 'description' THEN column_value IN (SELECT label FROM code_labels WHERE kind = 'play_description')
    WHEN 'game_type' THEN column_value IN (SELECT label FROM code_labels WHERE kind = 'game_type')
    ELSE true
END IS NOT TRUE
