SELECT
    game_id,
    count(*) OVER game AS pitch_count,
    count(*) FILTER (pitch_type_id IS NULL) OVER game AS untyped_count,
    bool_and(pitch_type_id IS NOT NULL) OVER game AS is_valid,
    inning,
    post_home_score,
    post_away_score
FROM pitches
WINDOW game AS (PARTITION BY game_id)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY at_bat_number DESC, pitch_number DESC) = 1
