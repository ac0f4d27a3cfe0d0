SELECT
    pitcher AS pitcher_id,
    row_number() OVER (PARTITION BY pitcher ORDER BY game_id, at_bat_number, pitch_number) AS position,
    game_id, at_bat_number, pitch_number, pitch_type_id, release_speed
FROM pitches
WHERE pitch_type_id IS NOT NULL
