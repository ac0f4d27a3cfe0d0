WITH compared AS (
    SELECT *, round(release_speed - avg(release_speed) OVER (PARTITION BY year(game_date), pitch_type_id), 6) AS excess
    FROM (${labelled_pitches})
    JOIN games USING (game_id)
    WHERE pitch_type_id IS NOT NULL AND isfinite(release_speed)
)
SELECT
    batter AS batter_id,
    pitch_type_id,
    CASE WHEN excess <= -1.5 THEN 'slow' WHEN excess >= 1.5 THEN 'fast' ELSE 'usual' END AS speed_band,
    count(*) AS pitch_count,
    count(*) FILTER (description IN ('swinging_strike', 'swinging_strike_blocked')) AS whiffs,
    count(*) FILTER (pitch_outcome_type = 2) AS balls_in_play,
    count(*) FILTER (event = 'home_run') AS home_runs
FROM compared
GROUP BY ALL
