SELECT
    *,
    EXISTS (FROM pitches p WHERE p.game_id = g.game_id)
        AND NOT EXISTS (FROM pitches p WHERE p.game_id = g.game_id AND pitch_type_id IS NULL) AS is_valid
FROM games g
