-- The score after each game's last recorded pitch, where both sides of it are known.
SELECT game_id, post_home_score AS home_score, post_away_score::DOUBLE AS away_score
FROM (
    SELECT * FROM pitches
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY at_bat_number DESC, pitch_number DESC) = 1
)
WHERE isfinite(post_home_score) AND post_away_score IS NOT NULL
