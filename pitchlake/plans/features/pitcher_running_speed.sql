SELECT DISTINCT
    pitcher AS pitcher_id,
    game_id,
    at_bat_number,
    count(*) FILTER (isfinite(release_speed)) OVER earlier AS prior_pitches,
    avg(release_speed) FILTER (isfinite(release_speed)) OVER earlier AS prior_avg_speed
FROM pitches
WHERE pitch_type_id IS NOT NULL
WINDOW earlier AS (
    PARTITION BY pitcher ORDER BY game_id, at_bat_number GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
