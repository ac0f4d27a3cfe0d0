WITH first_types AS (
    SELECT game_id, game_type_id
    FROM pitches
    WHERE game_type_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY at_bat_number, pitch_number) = 1
)
SELECT games.*, game_type_id, label AS game_type
FROM games
LEFT JOIN first_types USING (game_id)
LEFT JOIN code_labels ON label_id = game_type_id
