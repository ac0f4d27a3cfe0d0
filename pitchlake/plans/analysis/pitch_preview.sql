SELECT
    row_number() OVER (ORDER BY game_id, at_bat_number, pitch_number)::INT AS position,
    game_id, at_bat_number, pitch_number, pitcher, batter, pitch_type_id, release_speed
FROM pitches
QUALIFY position <= 100
